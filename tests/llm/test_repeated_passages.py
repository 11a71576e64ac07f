"""Removal of repeated passages against a search of all windows, and odd rows."""

import random

import numpy as np
import pytest

from hirelake.llm.repeated_passages import anchored_stretches, remove_repeats


def kept_by_search(texts, length):
    """``n_removed, n_spans, kept`` of each (id, text), from a table of every window's smallest id."""
    order = lambda i: float("inf") if i is None else i
    first = {}
    for i, text in texts:
        for at in range(len(text) - length + 1):
            window = text[at:at + length]
            first[window] = min(order(i), first.get(window, float("inf")))
    out = []
    for i, text in texts:
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if first[text[at:at + length]] < order(i):
                gone[at:at + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((i, len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone) if not g)))
    return out


def related_texts(seed, n=60):
    """Texts made up for this test from shared passages, some of few letters, with edits, copies and a repeated id."""
    r = random.Random(seed)
    passages = ["".join(r.choices(r.choice(["ab", "abcdefgh ", "é x"]), k=r.choice([15, 30, 49, 50, 51, 120, 400]))) for _ in range(12)]
    texts = []
    for i in range(n):
        text = "".join(r.choice([r.choice(passages), "".join(r.choices("uvwxyz", k=r.randrange(60)))]) for _ in range(r.randrange(7)))
        texts.append((r.randrange(n), text))
    return texts + texts[:3] + [(n, None), (None, passages[-1]), (None, passages[-1]), (n + 1, "a" * 300), (n + 2, "a" * 49)]


@pytest.mark.parametrize("length,crowd", [(50, 1 << 16), (50, 2), (16, 5), (23, 1 << 16)])
def test_equals_a_search_of_all_windows(spark, length, crowd):
    texts = related_texts(length + crowd)
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id int, text string, kept int").repartition(3)
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, length, crowd).collect()]
    expected = kept_by_search([(i, (t or "").encode()) for i, t in texts], length)
    assert sum(e[2] for e in expected) > 1000
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_window_lies_in_one_stretch():
    r = np.random.default_rng(1)
    text = r.integers(0, 4, 300_000).astype(np.uint8)
    sizes = np.array([0, 49, 50, 51, 120_000, 0, 179_850])
    _, spot, more = anchored_stretches(text, sizes, 50)
    windows = np.concatenate([np.arange(s, s + m + 1) for s, m in zip(spot, more)])
    ends = np.cumsum(sizes)
    assert windows.tolist() == [i for end, size in zip(ends, sizes) for i in range(end - size, end - 49)]
