"""Exact groups of near-duplicate texts by Jaccard similarity of word shingles.

Texts are compared through parity sketches. Each shingle is XORed, as a 64-bit
code, into one of m words of a sketch, so two shingle sets that differ in d
shingles have sketches that differ in at most d words. For a size band, the
similarity bound limits d; sketches of m > d words then agree in at least
m - d words. A document is filed under its d + 1 fullest words: the fullest
word that two similar documents share is always among them, and full words
hardly ever agree by chance.

Documents that share a filed word form clusters. Texts with common passages
can chain these into large ones, so sets are first compared by short bit
sketches, whose Hamming distance is at most the number of differing shingles.
In the small clusters that remain, sets are compared exactly. Both comparisons
go block by block and write only links that join two groups, so copies never
multiply into pairs. Each set goes to one block first, together with a few
others of its cluster; only sets that this leaves outside the cluster's largest
group are then compared with all blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeloom.llm.components import connected_components
from codeloom.llm.stored import stored
from codeloom.llm.streams import sorted_groups
from codeloom.llm.words import Slice, mix, word_slices
from codeloom.session import materialize
from codeloom.sources.tables import read_table

BLOCK_SETS = 256        # sets that one block comparison takes from a large cluster, while it has up to MOST_BLOCKS blocks
MOST_BLOCKS = 16
PIVOTS = 8              # sets of a large cluster, on average, that go to all of its blocks at first
BLOCK_SHINGLES = 2_000_000  # shingles in a block at most, but for a single longer text
SKETCHED_SETS = 1024    # the same two limits where only bit sketches are compared
SKETCHED_SHINGLES = 8_000_000
NODE = "xxhash64(set_id, band)"  # a set in one of its two size bands
LEAST_VOLUME = 500      # shingles that a smaller set counts as, which limits the sets of a block


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased; a set holds the distinct runs of ``shingle`` words, or the
    whole text if it is shorter. Returns one row per document: the id,
    ``n_shingles`` and ``component_id``, the smallest id reachable over
    links (the document's own if it has none). Null, empty and blank texts
    have no shingles and no links. Ids must be unique integers. Shingles are
    compared by 64-bit hashes. Other columns are not read.
    """
    docs = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    sizes = materialize(docs.mapInArrow(lambda it: _set_rows(it, shingle), "doc_id long, n_shingles long, set_id long"))
    filed = (docs.select("text").mapInArrow(lambda it: _filed_words(it, shingle, percent), "word long, set_id long, band int")
             .select("word", F.expr(NODE).alias("node")))
    shared = (filed.repartition(F.col("word")).sortWithinPartitions("word", "node")
              .mapInArrow(_stars, "a long, b long"))
    clusters = connected_components(shared)
    clusters = _compared(_members(sizes, clusters, percent), F.expr(NODE), SKETCHED_SETS, SKETCHED_SHINGLES,
                         lambda places: _sketch_links(docs, places, shingle, percent))
    links = _compared(_members(sizes, clusters, percent), F.col("set_id"), BLOCK_SETS, BLOCK_SHINGLES,
                      lambda places: _exact_links(docs, places, shingle, percent))

    labelled = sizes.join(links, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    smallest = labelled.where("n_shingles > 0").groupBy("root").agg(
        F.min("doc_id").alias("smallest"), F.count("*").alias("members")).where("members > 1")
    return labelled.join(smallest, "root", "left").select(
        F.col("doc_id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("smallest", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, with all its columns.

    Of rows with the same id, one stays.
    """
    groups = near_duplicate_groups(docs, shingle, percent)
    ids = stored(groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("first"))
                 .where("doc_id <> first or rows > 1"))
    kept = docs.join(ids.where("doc_id <> first").select("doc_id"), "doc_id", "left_anti")
    repeated = ids.where("doc_id = first").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85 % alike."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=4, percent=85)


def _members(sizes: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """One document per distinct set of each cluster, with its cluster, size and size band.

    A set meets the sets of its own size band and, as the smaller one, those
    of the next. It is a separate node in each, so that clusters do not chain
    from band to band.
    """
    members = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    one_text = (sizes.where("n_shingles > 0").groupBy("set_id")
                .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
                .withColumn("band", _band("n_shingles", percent))
                .withColumn("band", F.explode(F.array("band", F.col("band") + 1))).withColumn("node", F.expr(NODE)))
    return stored(members.join(one_text, "node").select("doc_id", "set_id", "root", "band", "n_shingles"))


def _compared(members: DataFrame, node: Column, sets: int, shingles: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Connected components of the links that ``compare`` finds inside the clusters of ``members``.

    ``compare`` gets ``doc_id, band, place`` and links the nodes of each place.
    Clusters are cut into blocks of about ``sets`` sets, or of more if that
    gives over MOST_BLOCKS blocks, but of ``shingles`` shingles at most.
    """
    cluster, name = ["root", "band"], F.xxhash64("root", "band", "own", "other").alias("place")

    def blocks(n: str, volume: str) -> Column:
        return F.greatest(F.ceil(F.col(volume) / shingles), F.least(F.lit(MOST_BLOCKS), F.ceil(F.col(n) / sets))).cast("int")

    def part(count: str, seed: int) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col(count)).cast("int")

    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    volume = F.greatest("n_shingles", F.lit(LEAST_VOLUME))
    sizes = members.groupBy(cluster).agg(F.count("*").alias("sets"), F.sum(volume).alias("volume")).where("sets > 1")
    sizes = stored(sizes.select(*cluster, "sets", blocks("sets", "volume").alias("blocks")))
    # Each set goes to its own block, and a few to all of them, which joins the groups of different blocks.
    pivot = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("sets")) < PIVOTS
    places = members.join(sizes, cluster).withColumn("other", F.lit(-1)).withColumn(
        "own", F.explode(F.when(pivot, every("blocks")).otherwise(F.array(part("blocks", 0)))))
    groups = connected_components(compare(stored(places.select("doc_id", "band", name))))

    wide = members.join(sizes.where("blocks > 1"), cluster).withColumn("node", node)
    grouped = stored(wide.join(groups.withColumnRenamed("root", "group"), "node", "left").withColumn("group", F.coalesce("group", "node")))
    by_group = grouped.groupBy(*cluster, "group").agg(F.count("*").alias("n"), F.sum(volume).alias("volume"))
    left = by_group.groupBy(cluster).agg(F.max_by("group", F.struct("n", "group")).alias("main"), (F.sum("n") - F.max("n")).alias("open"),
                                         F.sum("volume").alias("volume")).where("open > 0")
    left = stored(left.select(*cluster, "main", blocks("open", "volume").alias("parts")))
    if left.isEmpty():
        return groups
    # Sets outside the largest group meet every set of the cluster: one side in its blocks, the other in parts.
    rest = grouped.join(left, cluster)
    all_sets = rest.withColumn("own", part("blocks", 0)).withColumn("other", F.explode(every("parts")))
    open_sets = rest.where("group <> main").withColumn("other", part("parts", 2)).withColumn("own", F.explode(every("blocks")))
    places = all_sets.select("doc_id", "band", name).unionByName(open_sets.select("doc_id", "band", name)).distinct()
    return connected_components(groups.toDF("a", "b").unionByName(compare(stored(places))))


def _sketch_links(docs: DataFrame, places: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a, b`` that span the nodes of each place whose bit sketches allow the similarity."""
    # Sketching every text costs less than a join that may have to shuffle the texts.
    sketches = docs.mapInArrow(lambda it: _sketch_rows(it, shingle, percent), "doc_id long, band int, set_id long, size long, sketch binary")
    return (sketches.join(places, ["doc_id", "band"])
            .select("place", F.expr(NODE).alias("node"), "size", "sketch").repartition(F.col("place")).sortWithinPartitions("place")
            .mapInArrow(lambda it: _compare_sketches(it, percent), "a long, b long"))


def _exact_links(docs: DataFrame, places: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a, b`` that span the groups of similar sets of each place."""
    sets = (docs.join(places.select("doc_id"), "doc_id", "left_semi")
            .mapInArrow(lambda it: _sets(it, shingle), "doc_id long, set_id long, shingles binary"))
    return (sets.join(places.select("doc_id", "place"), "doc_id")
            .repartition(F.col("place")).sortWithinPartitions("place").select("place", "set_id", "shingles")
            .mapInArrow(lambda it: _compare(it, percent), "a long, b long"))


def band_tops(percent: int, largest: int) -> list[int]:
    """Largest set size of each band; similar sets lie in one band or in neighbouring ones."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, -(-tops[-1] * 100 // percent)))
    return tops


def _band(size: str, percent: int) -> Column:
    """Band of the set size in column ``size``."""
    tops = F.array(*[F.lit(t) for t in band_tops(percent, 2**40)])
    return F.size(F.filter(tops, lambda top: top < F.col(size)))


def _shingle_sets(part: Slice, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in a slice, and each text's bounds in them."""
    words = part.word_hashes()
    grams, whole = part.gram_hashes(words, shingle)
    counts = np.diff(part.bounds)
    for i in np.flatnonzero((counts > 0) & (counts < shingle)).tolist():
        at = part.bounds[i]
        short = words[at:at + counts[i]] * (2 * np.arange(counts[i], dtype=np.uint64) + np.uint64(3))
        grams[at] = mix(short.sum(keepdims=True))[0]
        whole[at] = True
    text = np.repeat(np.arange(part.count), counts)[whole]
    grams = grams[whole]
    bounds = np.searchsorted(text, np.arange(part.count + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        grams[a:b].sort()
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.concatenate(([0], np.cumsum(new)))[bounds]


def _set_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit id per set, equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5851F42D4C957F2D)))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _set_rows(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in word_slices(batch.column("text")):
            grams, bounds = _shingle_sets(part, shingle)
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(part.first, part.count),
                                   "n_shingles": np.diff(bounds), "set_id": _set_ids(grams, bounds)})


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in word_slices(batch.column("text")):
            grams, bounds = _shingle_sets(part, shingle)
            packed = [grams[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(part.first, part.count),
                                   "set_id": _set_ids(grams, bounds), "shingles": pa.array(packed, pa.binary())})


def _filed_words(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The sketch words that each distinct set is filed under, once per partition."""
    seen: set[int] = set()
    for batch in batches:
        for part in word_slices(batch.column("text")):
            grams, bounds = _shingle_sets(part, shingle)
            ids = _set_ids(grams, bounds)
            fresh = []
            for i, (key, n) in enumerate(zip(ids.tolist(), np.diff(bounds).tolist())):
                if n and key not in seen:
                    seen.add(key)
                    fresh.append(i)
            if not fresh:
                continue
            sizes = np.diff(bounds)[fresh]
            tokens = np.concatenate([grams[bounds[i]:bounds[i + 1]] for i in fresh])
            tops = np.array(band_tops(percent, int(sizes.max())) + [0])
            tops[-1] = max(tops[-2] + 1, -(-int(tops[-2]) * 100 // percent))
            home = np.searchsorted(tops, sizes)
            for band in (home, home + 1):
                word, owner = file_words(tokens, sizes, band, tops[band], percent)
                yield pa.record_batch({"word": word.view(np.int64), "set_id": ids[fresh][owner], "band": band[owner].astype(np.int32)})


def file_words(tokens: np.ndarray, sizes: np.ndarray, band: np.ndarray, top: np.ndarray,
               percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fullest sketch words of each set, and the set that each belongs to.

    ``tokens`` holds the sets one after another; ``top`` is the largest set
    size of the band that a set is filed in.
    """
    differ = 2 * top * (100 - percent) // (100 + percent)  # most differing shingles of a similar pair
    width = 2 * (differ + 1)
    base = np.concatenate(([0], np.cumsum(width)))
    word = np.repeat(base[:-1], sizes) + ((tokens >> np.uint64(11)) % np.repeat(width, sizes).astype(np.uint64)).astype(np.int64)
    order = np.argsort(word)
    counts = np.bincount(word, minlength=base[-1])
    filled = np.flatnonzero(counts)
    value = np.zeros(base[-1], np.uint64)
    value[filled] = np.bitwise_xor.reduceat(mix(tokens[order]), (np.cumsum(counts) - counts)[filled])
    owner = np.repeat(np.arange(len(sizes)), width)
    place = np.arange(base[-1]) - base[owner]
    key = mix(value + mix((band[owner] * np.int64(1 << 32) + place).astype(np.uint64)))
    # Fullest first; ties in an order that depends on the word alone.
    ranked = np.lexsort((key, -counts, owner))
    keep = ranked[place <= differ[owner]]
    return key[keep], owner[keep]


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the nodes filed under one word to the first of them; rows come sorted by word."""
    word, first = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        words, sets = batch.column("word").to_numpy(), batch.column("node").to_numpy()
        begins = np.ones(len(words), bool)
        begins[1:] = words[1:] != words[:-1]
        begins[0] = word is None or words[0] != word
        at = np.maximum.accumulate(np.where(begins, np.arange(len(words)), -1))
        centre = np.where(at >= 0, sets[at], first if first is not None else 0)
        word, first = words[-1], centre[-1]
        linked = centre != sets
        pairs = np.unique(np.stack((sets[linked], centre[linked])), axis=1)
        yield pa.record_batch({"a": pairs[0], "b": pairs[1]})


def _sketch_rows(batches: Iterator[pa.RecordBatch], shingle: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The bit sketches of each set for its own size band and for the next one."""
    for batch in batches:
        for part in word_slices(batch.column("text")):
            grams, bounds = _shingle_sets(part, shingle)
            sizes = np.diff(bounds)
            tops = np.array(band_tops(percent, 2 * int(sizes.max(initial=1)) + 2))
            home = np.searchsorted(tops, sizes)
            for band in (home, home + 1):
                sketches = [bit_sketch(grams[a:b], top).tobytes() for a, b, top in zip(bounds[:-1].tolist(), bounds[1:].tolist(), tops[band].tolist())]
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(part.first, part.count), "band": band.astype(np.int32),
                                       "set_id": _set_ids(grams, bounds), "size": sizes, "sketch": pa.array(sketches, pa.binary())})


def _compare_sketches(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["place"]):
        ids, sizes = group["node"].to_numpy(), group["size"].to_numpy()
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        found = _spanning(sizes, sketches, percent)
        if found:
            a, b = np.array(found).T
            yield pa.record_batch({"a": ids[a], "b": ids[b]})


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["place"]):
        ids = group["set_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        found = spanning_links(sets, percent)
        if found:
            a, b = np.array(found).T
            yield pa.record_batch({"a": ids[a], "b": ids[b]})


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect every group of similar sets, each set being sorted and distinct."""
    sizes = np.array([len(s) for s in sets])
    sketches = np.stack([bit_sketch(s, int(sizes.mean())) for s in sets]) if len(sets) > 3 else None
    return _spanning(sizes, sketches, percent, sets)


def _spanning(sizes: np.ndarray, sketches: np.ndarray | None, percent: int, sets: list[np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links between sets that may be similar by size and sketch and, where ``sets`` are given, are.

    A set found similar leaves the open ones, so large groups of copies take
    about one comparison per set. Bit sketches rule out most other pairs:
    each differing shingle flips one bit.
    """
    open_, links = np.arange(len(sizes)), []
    while len(open_):
        queue, open_ = [int(open_[0])], open_[1:]
        while queue and len(open_):
            x = queue.pop()
            near = np.minimum(sizes[open_], sizes[x]) * 100 >= np.maximum(sizes[open_], sizes[x]) * percent
            joined = np.flatnonzero(near)
            if sketches is not None:
                flipped = np.bitwise_count(sketches[open_[joined]] ^ sketches[x]).sum(axis=1, dtype=np.int64)
                joined = joined[flipped * (100 + percent) <= (sizes[open_[joined]] + sizes[x]) * (100 - percent)]
            if sets is not None:
                joined = np.array([i for i in joined.tolist() if _similar(sets[x], sets[open_[i]], percent)], int)
            if len(joined):
                links += [(x, i) for i in open_[joined].tolist()]
                queue += open_[joined].tolist()
                open_ = np.delete(open_, joined)
    return links


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = np.concatenate((a, b))
    both.sort()
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(a) + len(b) - common)


def bit_sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """Parity of the shingles that fall on each bit, with about four bits to a shingle for sets of ``size`` shingles."""
    bits = 64 * min(1024, max(4, size // 16))
    counts = np.bincount(((shingles >> np.uint64(17)) % np.uint64(bits)).astype(np.intp), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.uint64)
