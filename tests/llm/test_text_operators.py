"""Text operators against brute-force versions on small made-up texts with odd rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from codeloom.llm import (
    byte_pairs, contamination, language, near_duplicates, personal_data, piece_model, quality, repeated_lines, url_rules,
    web_archive)
from codeloom.llm.components import connected_components
from codeloom.llm.words import text_buffers

LONG = " ".join(f"w{i % 97}x{i}" for i in range(30000))
ODD = [None, "", " \n\t ", "one", "one two  three", "Émile ñ 日本", LONG]


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def table(spark, texts, extra=True):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.withColumns({"size": F.lit("clash"), "band": F.lit(None).cast("int"), "spans": F.lit(0), "repeated_spans": F.lit(0)}) if extra else df


def variants():
    """Made-up texts: exact copies, texts with a few changed words, and unrelated ones."""
    draw = random.Random(3)
    texts = list(ODD)
    for group in range(12):
        base = [f"g{group}v{draw.randrange(400)}" for _ in range(draw.choice([5, 12, 60, 200]))]
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = f"n{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
        texts.append(texts[-1].upper())
    return texts


@pytest.mark.parametrize("shingle, percent", [(4, 85), (5, 80), (1, 50)])
def test_near_duplicate_groups_lose_no_link(spark, shingle, percent):
    texts = variants()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", fold(t))
        sets.append({tuple(w[i:i + shingle]) for i in range(max(1, len(w) - shingle + 1))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:  # smallest reachable id, by repeated passes over all links
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in range(len(group))):
            break
    got = near_duplicates.near_duplicate_groups(table(spark, texts), shingle, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = near_duplicates.drop_near_duplicates(table(spark, texts), shingle, percent)
    assert {r.doc_id for r in kept.collect()} == set(group) and "band" in kept.columns


def test_one_of_repeated_rows_and_near_copies_stays(spark):
    texts = variants()[len(ODD):len(ODD) + 7] + ["alone"]
    docs = table(spark, texts)
    kept = near_duplicates.drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect())


@pytest.mark.parametrize("task_edges", [10**6, 40])
def test_components_of_a_long_chain(spark, task_edges):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    more = spark.createDataFrame([(1000, 1003), (1003, 1001), (1001, 1002), (7, 7), (None, 1), (2000, 2000)], "a long, b long")
    got = connected_components(edges.union(edges).union(more).repartition(7), task_edges).collect()
    assert len(got) == 302 and {r.node: r.root for r in got} == {**{i: 0 for i in range(1, 300)}, **{i: 1000 for i in (1001, 1002, 1003)}}
    assert connected_components(edges.limit(0)).count() == 0


def test_byte_pairs_equal_the_reference_encoder_and_decode_back(spark):
    tokens = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    draw = random.Random(5)
    texts = [*ODD, "x" * 3000, "I'll 's'sabc don't ''ve '", "  a \n b  c", "👍🏽 12３", "<|endoftext|>", "a\x1cb\x85c"]
    texts += ["".join(chr(draw.choice([draw.randrange(1, 127), draw.randrange(128, 1500), 32, 39])) for _ in range(50)) for _ in range(300)]
    rows = byte_pairs.decode(byte_pairs.encode(table(spark, texts), tokens), tokens).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = encoder.encode_ordinary(texts[r.doc_id] or "")
        assert np.frombuffer(bytes(r.token_ids), np.uint32).tolist() == want and r.n_tokens == len(want)
        assert bytes(r.decoded).decode() == (texts[r.doc_id] or "")


def test_benchmark_overlap(spark):
    passage = " ".join(map(str, range(10, 30)))
    texts = [*ODD, "a b c d", "x A, b! z", " ".join(map(str, range(60))), "the END", "5 " + passage]
    items = [(1, "a b"), (2, "c"), (3, None), (4, passage), (4, passage), (None, "one"), (5, "the end"), (10, "the end")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t))
    runs = {}
    for key, text in items:
        w = split(text)
        for i in range(max(1, len(w) - 12)):
            if w and key:
                runs.setdefault(tuple(w[i:i + 13]), set()).add(str(key))
    got = contamination.benchmark_overlap(table(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    for r in got.collect():
        w, hit, found = split(texts[r.doc_id]), set(), set()
        for size in {len(k) for k in runs}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in runs:
                    hit |= set(range(i, i + size))
                    found |= runs[tuple(w[i:i + size])]
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_repeated_passages_go_and_first_ones_stay(spark):
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    a, b, c, e = run("a", 60), run("b", 20), run("c", 20), run("e", 20)
    texts = [f"x y\n{a}\nshort tail\nend", f"new\n{a}\nshort tail\nother", None, "", f"{b}\n\n{c}\n{e}\nq", f"w\n{b}\n{c}\n {e} \nz",
             f"{b}\n{c}\nonly forty", a]
    got = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {**dict(enumerate(texts)), 1: "new\nother", 5: "w\nz", 7: ""}


def test_repeated_passages_go_to_their_last_line(spark):
    """Made-up texts that share passages with different earlier texts."""
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{run('p', 60)}\n{run('edited', 30)}", *[f"{run('p', 60)}\n{run('tail', 30)}"] * 3]
    draw = random.Random(4)
    pool = [run(f"l{i}x", draw.choice([1, 5, 12, 30, 49, 50, 70])) for i in range(25)]
    for _ in range(40):
        at = [draw.randrange(25) for _ in range(4)]
        texts.append("\n".join(x for i in at for x in pool[i:i + draw.randrange(1, 9)]))
    places = [(d, i, line) for d, t in enumerate(texts) for i, line in enumerate(t.split("\n"))]
    gone = set()
    for n, (d, i, _) in enumerate(places):
        for m in range(n):
            size = 0
            while n + size < len(places) and places[n + size][0] == d and places[m + size][0] == places[m][0] and places[n + size][2] == places[m + size][2]:
                size += 1
            if sum(len(places[n + k][2].split()) for k in range(size)) >= 50:
                gone |= {(d, i + k) for k in range(size)}
    want = {d: "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in enumerate(texts)}
    assert want[1] == run("tail", 30) and want[2] == want[3] == ""
    assert {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(table(spark, texts)).collect()} == want


def test_quality_counts(spark):
    texts = [*ODD, "a b c d e f g h i a b c d e f g h j", "x y\nx y\n\n\nz #$", "la " * 50, "ok fine " * 3]
    docs = table(spark, texts).withColumns({"lang": F.lit(None).cast("string"), "source": F.lit("s")})
    for r in quality.judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(w[i:i + 8]) for i in range(len(w) - 7))
        hit = {j for i in range(len(w) - 7) if seen[tuple(w[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), len(hit), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 20 or 100 * len(hit) > 30 * len(w)) and not (r.kept and r.base_failed)


def test_quality_limits_follow_language_and_source(spark):
    draw = random.Random(5)

    def text(length, symbols=0):
        words = ["".join(draw.choices("abcdefghij", k=max(1, length + draw.randrange(-1, 2)))) for _ in range(60)]
        return " ".join(words + ["#$"] * symbols)

    # Words of 20 letters are ordinary in one source only; "" and null are languages of their own.
    rows = [(text(5), "en", "web", True) for _ in range(300)] + [(text(20), "en", "terms", True) for _ in range(300)]
    rows += [(text(5), "", "web", True) for _ in range(200)] + [(text(20), None, "web", True) for _ in range(200)]
    rows += [(text(20), "en", "web", False), (text(5, symbols=60), "en", "web", False), (text(60), "en", "terms", False),
             (text(5, symbols=60), "en", "rare", False), (text(5), "en", "rare", True), (text(5), "xx", None, True), (text(20), "", "web", False)]
    docs = spark.createDataFrame([(i, *r[:3]) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    wrong = [(r.doc_id, rows[r.doc_id][1:]) for r in quality.judge_quality(docs).collect() if r.kept != rows[r.doc_id][3]]
    assert wrong == []


def test_identifiers_and_those_found_by_their_context(spark):
    # All addresses and numbers are made up for the test.
    texts = [*ODD, "a@b@c.d x%y@e.f.g%h@i.j 👍 q@r.s", "1.2.3.4.5.6.7.8 999.1.1.1 0255.001.1.1", "4" * 30 + " x 4111 1111 1111 1111 x",
             "a" * 100000 + "@b.c " + "1" * 50000]
    texts += [f"please call tel: +1 (415) 555-{1000 + i} now" for i in range(20)] + ["please call tel: (415) 555-2671 now"]
    got = personal_data.find_identifiers(table(spark, texts)).collect()
    pieces = {(r.doc_id, r.kind, texts[r.doc_id][r.start:r.end]) for r in got}
    n = len(ODD)
    assert {p for p in pieces if p[0] in (n, n + 1, n + 2)} == {
        (n, "email", "b@c.d"), (n, "email", "x%y@e.f.g"), (n, "email", "%h@i.j"), (n, "email", "q@r.s"), (n + 1, "ip", "1.2.3.4"),
        (n + 1, "ip", "5.6.7.8"), (n + 1, "ip", "0255.001.1.1"), (n + 2, "card", "4111 1111 1111 1111")}
    assert (len(texts) - 1, "phone", "(415) 555-2671") in pieces
    assert [r.seed for r in got if r.doc_id == len(texts) - 1] == [False]


def test_identifiers_beside_others(spark):
    # All addresses and numbers are made up for the test.
    texts = [f"please call tel: +1 (415) 555-{1000 + i} now" for i in range(20)]
    texts += ["👍 call tel: (415) 555-2671 10.0.0.7", "call tel: (415) 555-2672 (10.0.0.7) 10.0.0.8 12", "at 10.0.0.7 tel: 555-2673 a@b.c"]
    got = personal_data.find_identifiers(table(spark, texts)).where("doc_id >= 20").collect()
    assert sorted((r.doc_id, r.seed, texts[r.doc_id][r.start:r.end]) for r in got) == [
        (20, False, "(415) 555-2671"), (20, True, "10.0.0.7"), (21, False, "(415) 555-2672"), (21, True, "10.0.0.7"), (21, True, "10.0.0.8"),
        (22, False, "555-2673"), (22, True, "10.0.0.7"), (22, True, "a@b.c")]


def test_secrets_and_texts_full_of_addresses(spark):
    # All keys, tokens and addresses are made up for the test.
    key = "0123456789abcdef0123456789abcdef"
    texts = [f'x token = "{key}" y', f"KEY:'{key}/+=' a@b.c", f'token = "{key}', 'name = "onlylettersandnodigits"', 'id = "short1"',
             " ".join(f"u{i}@example.com" for i in range(100_000))]
    got = personal_data.find_identifiers(table(spark, texts)).collect()
    assert sorted((r.doc_id, r.kind, texts[r.doc_id][r.start:r.end]) for r in got if r.doc_id < 5) == [
        (0, "secret", key), (1, "email", "a@b.c"), (1, "secret", key + "/+=")]
    assert sum(r.doc_id == 5 and r.kind == "email" for r in got) == 100_000


def test_url_rules_and_list(spark):
    urls = ["http://a.NET/x", "https://b.example.net/en/1?q", "http://net", "nothing", None, "http://xnet.com/en/", "http://Bad.com/p/?utm_a=1#f",
            "http://bad.com/p?id=1", "http://www.bad.com/p"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("key", F.lit(1))
    rules = spark.createDataFrame([("net", "/", "block"), ("example.net", "/en/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, rules, spark.createDataFrame([("https://bad.com/p/",), (None,)], "url string")).collect()
    assert {r.page_id: (r.host, r.rule, r.verdict) for r in got} == {
        0: ("a.net", "net/", "block"), 1: ("b.example.net", "example.net/en/", "allow"), 2: ("net", None, "allow"), 3: ("", None, "allow"),
        4: ("", None, "allow"), 5: ("xnet.com", None, "allow"), 6: ("bad.com", None, "block"), 7: ("bad.com", None, "allow"),
        8: ("www.bad.com", None, "block")}


def test_archive_round_trip(spark, tmp_path):
    html = {1: "é" * 600, 2: "é" * 600, 3: "short", 4: "short", 5: None, -7: "é" * 600, 9: LONG}
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nX: y", h) for i, h in html.items()], "page_id long, url string, html string")
    manifests = [web_archive.write_archive(pages.repartition(n), str(tmp_path / f"a{n}"), file_bytes=500).orderBy("file").collect() for n in (1, 3)]
    assert manifests[0] == manifests[1]  # the same files whatever order the rows come in
    got = {r.page_id: r for r in web_archive.read_archive(spark, str(tmp_path / "a1")).collect()}
    for i, h in html.items():
        data = (h or "").encode()
        assert got[i].payload_digest == hashlib.sha1(data).hexdigest() and got[i].payload_bytes == len(data)
        assert got[i].refers_to == (2 if i in (1, -7) else None)
        assert got[i].payload is None if i in (1, -7) else bytes(got[i].payload) == data


def test_piece_lattice_sums_all_segmentations():
    pieces = {b"a": -1.0, b"b": -2.0, b"ab": -1.5, b"ba": -3.0, b"aba": -4.0}
    lattice = piece_model.Lattice(list(pieces.items()))

    def total(text):
        return 1.0 if not text else sum(np.exp(w) * total(text[len(p):]) for p, w in pieces.items() if text.startswith(p))

    for word in (b"aba", b"abab", b"bbabaab"):
        edges = lattice.edges(np.frombuffer(word, np.uint8)[None])
        assert np.isclose(lattice.forward(edges, len(word))[0, -1], np.log(total(word)))
        assert np.isclose(lattice.backward(edges, len(word))[0, 0], np.log(total(word)))


def test_word_scores(spark):
    texts = [*ODD, "a b a", "A q", "unseen words"]
    pieces = piece_model.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = piece_model.score_texts(table(spark, texts), pieces, F.col("doc_id") == len(texts) - 1).collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", fold(t)), None] for t in texts]
    counts = Counter(t for doc in tokens[:-1] for t in doc)
    for r in got:
        doc = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(doc), sum(counts[t] > 0 for t in doc), sum(counts.values()))
        assert np.isclose(r.base_score, sum(np.log10((counts[t] + 1) / (sum(counts.values()) + len(counts) + 1)) for t in doc))
        assert np.isfinite(r.score) and r.score < 0


def test_language_of_held_out_texts(spark):
    # Made-up languages: each draws its words from its own syllables.
    draw, kinds = random.Random(2), {"x": ["ka", "ti", "mo"], "y": ["sch", "lich", "ung"], "z": ["ción", "ñe", "ío"]}
    rows = [(i, " ".join("".join(draw.choices(kinds[k], k=3)) for _ in range(draw.randrange(3, 150))), k)
            for i, k in enumerate(draw.choices(list(kinds), k=600))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.train_network(docs.where("doc_id < 400"))
    got = {r.doc_id: r for r in language.identify(docs.where("doc_id >= 400"), network).collect()}
    assert sum(got[i].lang_pred == k for i, _, k in rows[400:]) >= 190
    blank = language.identify(table(spark, [None, "", "12 --"]), network).collect()
    assert [(r.lang_pred, r.score) for r in blank] == [("und", 0.0)] * 3
    assert language.train_network(docs.limit(0)) is None


def test_empty_tables(spark):
    docs = table(spark, ODD).limit(0).withColumns({"lang": F.lit("a"), "source": F.lit("b")})
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates.near_duplicate_groups(docs), contamination.benchmark_overlap(docs, items), quality.judge_quality(docs),
                   repeated_lines.drop_repeated_lines(docs), personal_data.find_identifiers(docs), language.drop_unidentified(docs),
                   piece_model.score_texts(docs, [(b"a", -1.0)], F.lit(False))):
        assert result.count() == 0


def test_buffers_of_sliced_columns():
    data, offsets = text_buffers(pa.array(["ab", None, "cde"]).slice(1))
    assert [bytes(data[a:b]) for a, b in zip(offsets, offsets[1:])] == [b"", b"cde"]


def test_words_of_odd_texts_are_counted(spark):
    texts = [None, "", "a", "A-b_c 1é日本:x[y`z{w\x7fv", " ; ", "x y " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([("i", "no such words")], "item_id string, text string")
    found = {r.doc_id: r.n_words for r in contamination.benchmark_overlap(docs, items).collect()}
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    assert found == {i: len(word.findall(text or "")) for i, text in enumerate(texts)}
