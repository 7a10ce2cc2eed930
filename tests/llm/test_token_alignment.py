"""Token alignment against a comparison of every token with every other; all texts are made up."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from codeloom.llm import token_alignment

TEXTS = [None, "", " ", "a", "I'll  be\n\tthere ", "👍🏽 naïve 日本語 ﬁ é", "has ▁ in it", "<|endoftext|><s></s><0x41>", "\x00\r\n", "x" * 5000,
         " " * 3000 + "end", "the cat sat on the mat " * 300]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_overlaps_of_any_piece_size(size):
    draw = random.Random(size)
    for _ in range(200):
        last = draw.randrange(1, 40)
        a, b = (np.array(sorted({*draw.choices(range(1, last + 1), k=draw.randrange(20)), last})) for _ in range(2))
        link_a, link_b, a_ends, b_ends = token_alignment.overlaps(a, b, size)
        spans_a, spans_b = (list(zip([0, *x.tolist()], x.tolist())) for x in (a, b))
        assert list(zip(link_a, link_b)) == [(i, j) for i, p in enumerate(spans_a) for j, q in enumerate(spans_b) if max(p[0], q[0]) < min(p[1], q[1])]
        assert a[a_ends - 1].tolist() == b[b_ends - 1].tolist() == sorted({*a.tolist()} & {*b.tolist()})
        bounds = list(token_alignment.merge_pieces(a, b, size))
        assert all(a1 - a0 + b1 - b0 == size for a0, a1, b0, b1 in bounds[:-1])


def aligned_by_hand(texts, files):
    """Per text the ids, groups and links, from the tokenizers' own tokens."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    for text in texts:
        want = f" {text}".encode()
        if not text or "▁" in text:
            yield [], [], "", []
            continue
        ids = first.encode(want.decode(), add_special_tokens=False)
        whole = [len(first.decode([i], skip_special_tokens=False).encode()) for i in ids.ids]
        if "�" in first.decode(ids.ids) or any(c > "\x7f" for c in text):  # tokens that hold parts of characters
            whole = [len(token) for token in ids.tokens]  # a byte-level token has one character for each byte
        pieces = [(i, 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())) for i in second.encode(text)]
        a, b = np.cumsum(whole).tolist(), np.cumsum([n for _, n in pieces]).tolist()
        assert a[-1] == b[-1] == len(want)
        groups, i, j = [], 0, 0
        for end in sorted({*a} & {*b}):
            x, y = a.index(end, i) + 1, b.index(end, j) + 1
            groups.append(",".join(map(str, ids.ids[i:x])) + "|" + ",".join(str(p) for p, _ in pieces[j:y]))
            i, j = x, y
        links, j = [], 0
        for i, end in enumerate(a):
            begin = end - whole[i]
            while b[j] <= begin:
                j += 1
            links += [(ids.ids[i], pieces[k][0]) for k in range(j, len(b)) if b[k] - pieces[k][1] < end] if len(b) < 500 else [
                (ids.ids[i], pieces[k][0]) for k in range(j, min(len(b), j + end - begin)) if b[k] - pieces[k][1] < end]
        yield a, b, ";".join(groups), links


def test_report_and_groups(spark, files, monkeypatch):
    draw = random.Random(6)
    texts = TEXTS + ["".join(draw.choices("abcdeé ÿ\n.,12日", k=draw.randrange(200))) for _ in range(150)] + ["twice over"] * 3
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string").withColumns({"chunk": F.lit("clash"), "place": F.lit(1)})
    want = list(aligned_by_hand([*texts, "no id"], files))
    counts = Counter(link for *_, links in want for link in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    vocabularies = token_alignment.read_vocabularies(*files)
    groups = {r.doc_id: r for r in token_alignment.token_groups(docs, vocabularies).collect()}
    report = {r.doc_id: r for r in token_alignment.alignment_report(docs.repartition(3), vocabularies).collect()}
    assert set(groups) == set(report) == {None, *range(len(texts))}
    for key, (a, b, written, links) in zip([*range(len(texts)), None], want):
        r, g = report[key], groups[key]
        assert g.groups == written and (g.n_a, g.n_b, g.n_links) == (r.n_a, r.n_b, r.n_links) == (len(a), len(b), len(links))
        assert g.n_groups == r.n_groups == len({*a} & {*b})
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if written else "")
        assert r.count_sum == sum(counts[x] for x in links) and r.n_best == sum(counts[x] == best[x[1]] for x in links)


def test_no_texts(spark, files):
    docs = spark.createDataFrame([], "doc_id string, text string")
    vocabularies = token_alignment.read_vocabularies(*files)
    assert token_alignment.alignment_report(docs, vocabularies).count() == token_alignment.token_groups(docs, vocabularies).count() == 0
