"""Periodic runs against a word-by-word search, and odd rows."""

import random

import numpy as np
import pytest

from hirelake.llm import queries
from hirelake.llm.periodic_runs import Grammar, collapse_runs, find_runs


def runs_word_by_word(words, least_words, least_periods):
    found = {}
    for period in range(1, len(words) // least_periods + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(least_words, least_periods * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(r):
    words = []
    for _ in range(r.randint(0, 6)):
        part = [r.randrange(r.choice([1, 2, 3, 50])) for _ in range(r.choice([1, 2, 3, 7, 8, 9, 20]))]
        words += part * r.choice([1, 2, 3, 5, 30]) + [r.randrange(60)] * r.choice([0, 1])
    return words


@pytest.mark.parametrize("least_words,least_periods", [(24, 3), (6, 2), (1, 2)])
def test_runs_equal_a_word_by_word_search(least_words, least_periods):
    r = random.Random(least_words)
    for _ in range(100):
        texts = [repetitive(r) for _ in range(r.randint(1, 5))]
        found = find_runs([np.array(t, np.uint64) for t in texts], least_words, least_periods)
        assert [[tuple(run) for run in f.tolist()] for f in found] == [runs_word_by_word(t, least_words, least_periods) for t in texts]


def test_grammar_tells_how_far_positions_agree():
    r = random.Random(5)
    words = [100, *(r.randrange(2) for _ in range(400)), *[1] * 90, *(r.randrange(2) for _ in range(300)), 101]
    pairs = [(i, j) for i in range(0, len(words), 7) for j in range(i + 1, len(words), 11)]
    agree = []
    for i, j in pairs:
        n = 0
        while words[i + n] == words[j + n]:
            n += 1
        agree.append(n)
    i, j = np.array(pairs).T
    assert Grammar(np.array(words, np.uint64)).common(i, j).tolist() == agree


def test_odd_rows(spark):
    looped = "head " + "a b c d e f g h " * 4 + "tail"
    rows = [(1, looped, 7), (1, looped, 7), (None, looped, 7), (2, None, 7), (3, "", 7), (4, " \t\n", 7), (5, "x " * 50_000, 7), (6, "à b c", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    found = collapse_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        if row.doc_id in (1, None):
            assert [tuple(run) for run in row.runs] == [(1, 32, 8)] and row.collapsed == "head a b c d e f g h tail"
        elif row.doc_id == 5:
            assert [tuple(run) for run in row.runs] == [(0, 50_000, 1)] and row.collapsed == "x"
        else:
            assert row.runs == [] and row.collapsed == ("à b c" if row.doc_id == 6 else "")
    assert collapse_runs(docs.limit(0)).count() == 0


def test_passages_report_the_run_that_repeats_most(spark):
    text = "a b c d e f g h " * 4 + "| " + "x y " * 20 + "| " + "p q " * 20
    found = queries.periodic_passages(spark.createDataFrame([(1, text), (2, "no run")], "doc_id int, text string")).collect()
    most = {row.doc_id: (row.n_runs, row.start, row.length, row.period, row.exponent_milli) for row in found}
    assert most == {1: (3, 33, 40, 2, 20_000), 2: (0, None, None, None, None)}
