"""Hard negatives against one SQL statement over all pairs, and the bounds of the sign codes."""

import math
import random

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from hirelake.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def vectors(n, dimensions, seed):
    """Rows around a few centres, with NULLs, non-finite components, ties and zero vectors."""
    r = random.Random(seed)
    centres = [[r.gauss(0, 1) for _ in range(dimensions)] for _ in range(4)]
    rows = []
    for i in range(n):
        vector = [x + r.gauss(0, 0.6) for x in r.choice(centres)]
        odd = i % 40
        if odd == 7:
            vector = [0.0] * dimensions
        elif odd in (8, 9, 10):
            vector[r.randrange(dimensions)] = {8: None, 9: math.nan, 10: math.inf}[odd]
        elif odd == 11:
            vector = None
        elif odd in (12, 13) and rows[-1][1]:
            vector = rows[-1][1]
        rows.append((i, vector, None if odd == 14 else r.randrange(4), "x"))
    return rows


@pytest.mark.parametrize("n,dimensions", [(600, 64), (300, 5), (300, 70)])
def test_equals_a_search_over_all_pairs(spark, n, dimensions):
    rows = vectors(n, dimensions, n + dimensions)
    got = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    table = pa.table({"vec_id": [r[0] for r in rows], "embedding": pa.array([r[1] for r in rows], pa.list_(pa.float32())), "label": [r[2] for r in rows]})
    with duckdb.connect() as db:
        db.register("embeddings", table)
        expected = db.sql(hn.HARD_NEGATIVES_SQL).fetchall()
    assert expected and sorted(map(tuple, got)) == sorted(expected)


def test_repeated_rows_count_once_and_empty_tables_give_nothing(spark):
    rows = vectors(200, 8, 1)
    once, twice = (sorted(map(tuple, hn.hard_negatives(spark.createDataFrame(r, SCHEMA)).collect())) for r in (rows, rows + rows[:90]))
    assert once == twice
    assert hn.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0


def test_several_blocks_of_anchors_give_the_same(spark, monkeypatch):
    docs = spark.createDataFrame(vectors(400, 8, 2), SCHEMA)
    whole = sorted(map(tuple, hn.hard_negatives(docs, every=5).collect()))
    monkeypatch.setattr(hn, "ANCHORS_PER_BLOCK", 20)
    monkeypatch.setattr(hn, "PAIRS_AT_ONCE", 64)
    assert whole and sorted(map(tuple, hn.hard_negatives(docs, every=5).collect())) == whole


@pytest.mark.parametrize("dimensions", [1, 64, 100])
def test_intervals_hold_the_true_scores(dimensions):
    given = np.floor(256 * np.random.default_rng(dimensions).standard_normal((200, dimensions)))
    codes, factors = hn.encode(given, hn.rotation(dimensions))
    frame = pd.DataFrame({"vec_id": range(200), "label": "a", "vector": [v.tobytes() for v in given.astype(np.int32)],
                          "codes": [c.tobytes() for c in codes], "factors": [f.tobytes() for f in factors]})
    block = hn.Block(pa.Table.from_pandas(frame), dimensions)
    low, high = hn.score_interval(block, block)
    true = given @ given.T
    assert (low <= true).all() and (true <= high).all()
    if dimensions > 1:
        assert (high - low).mean() < np.outer(factors[:, hn.CODES], factors[:, hn.CODES]).mean()
