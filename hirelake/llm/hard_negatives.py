"""Hard negatives for training on embeddings: rows of another label that score almost as high as a positive.

Vectors are rotated at random and coded by signs.  One code keeps one bit per
dimension, and a stored factor aligns it with the vector; what it misses is coded
by signs again, a few times.  The inner product of two coded vectors then takes
bit counts only, and the Cauchy-Schwarz inequality over the stored lengths of what
the codes miss gives an interval that holds the true score.  Only pairs whose
interval reaches the wanted range are scored on their integer components.

Anchors are scored against all rows in blocks: each task streams one part of the
rows past one block of anchors and keeps a short list per anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored

# One-bit codes per vector; each takes about 40% of what the last one missed.
CODES = 4
# Parts that the rows are dealt into, and anchors in one block at most, on average.
ROW_PARTS = 32
ANCHORS_PER_BLOCK = 1 << 17
# Scores computed at a time, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 20
ROTATION_SEED = 17

# Components are scored as integers of this many steps per unit.
STEPS = 256

ENCODED = "vec_id long, label string, vector binary, codes binary, factors binary"
FOUND = "anchor_id long, slot int, score long, vec_id long"

# The same search as one DuckDB statement over `embeddings`, for anchors whose id is divisible by 50.
HARD_NEGATIVES_SQL = """
with rows as (
  select vec_id, label, list_transform(embedding, lambda x: floor(256 * x::double)::bigint) as v from embeddings
  where label is not null and embedding is not null
    and list_bool_and(list_transform(embedding, lambda x: x is not null and isfinite(x)))),
scores as (
  select a.vec_id as anchor_id, b.vec_id, a.label = b.label as same, list_inner_product(a.v, b.v)::bigint as score
  from rows a join rows b on a.vec_id <> b.vec_id where a.vec_id % 50 = 0),
positives as (
  select * from scores where same qualify row_number() over (partition by anchor_id order by score desc, vec_id) <= 5)
select p.anchor_id, p.vec_id as positive_id,
       row_number() over (partition by p.anchor_id, p.vec_id order by n.score desc, n.vec_id)::integer as rank,
       n.vec_id as negative_id, p.score as positive_score, n.score as negative_score
from positives p join scores n on n.anchor_id = p.anchor_id and not n.same
  and 100 * n.score between 50 * p.score and 95 * p.score
qualify rank <= 3
"""


# ---------------------------------------------------------------- codes


def rotation(dimensions: int) -> np.ndarray:
    """A random rotation of ``dimensions`` axes."""
    return np.linalg.qr(np.random.default_rng(ROTATION_SEED).standard_normal((dimensions, dimensions)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes of integer vectors and their factors.

    Codes are ``(rows, CODES, words)`` of 64 bits.  Factors are one per code, then
    the length of the vector, of its coded part and of what the codes miss.
    """
    dimensions = len(turn)
    rest = vectors @ turn
    length = np.linalg.norm(rest, axis=1)
    coded = np.zeros_like(rest)
    bits = np.zeros((len(vectors), CODES, -(-dimensions // 64) * 64), np.uint8)
    factors = np.zeros((len(vectors), CODES + 3))
    for k in range(CODES):
        positive = rest >= 0
        factors[:, k] = np.abs(rest).mean(axis=1)
        step = np.where(positive, factors[:, k, None], -factors[:, k, None])
        coded += step
        rest = rest - step
        bits[:, k, :dimensions] = positive
    factors[:, CODES:] = np.stack([length, np.linalg.norm(coded, axis=1), np.linalg.norm(rest, axis=1)], 1)
    return np.packbits(bits, axis=2).view(np.uint64), factors


class Block:
    """Encoded vectors as arrays with one entry per vector."""

    def __init__(self, rows: pa.Table, dimensions: int):
        rows = rows.combine_chunks()
        self.ids = rows.column("vec_id").to_numpy()
        self.labels = rows.column("label").to_numpy()
        self.vectors = _array(rows, "vector", np.int32).reshape(-1, dimensions)
        self.codes = _array(rows, "codes", np.uint64).reshape(len(self.ids), CODES, -1)
        self.factors = _array(rows, "factors", np.float64).reshape(-1, CODES + 3)

    def part(self, at: slice) -> Block:
        out = object.__new__(Block)
        out.__dict__.update({name: values[at] for name, values in self.__dict__.items()})
        return out


def _array(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)


def score_interval(a: Block, b: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the scores of every vector of ``a`` with every one of ``b``."""
    dimensions = a.vectors.shape[1]
    estimate = np.zeros((len(a.ids), len(b.ids)))
    for i in range(CODES):
        for j in range(CODES):
            apart = sum(np.bitwise_count(a.codes[:, i, word, None] ^ b.codes[None, :, j, word]).astype(np.int32)
                        for word in range(a.codes.shape[2]))
            estimate += (dimensions - 2 * apart) * (a.factors[:, i, None] * b.factors[None, :, j])
    length, coded, missed = CODES, CODES + 1, CODES + 2
    # What the estimate leaves out is <a, missed of b> + <missed of a, coded part of b>.
    error = a.factors[:, length, None] * b.factors[None, :, missed] + a.factors[:, missed, None] * b.factors[None, :, coded]
    error += 1e-6 * (1 + a.factors[:, length, None] * b.factors[None, :, length])
    return estimate - error, estimate + error


# ---------------------------------------------------------------- search


class Shortlist:
    """The ``best`` highest scores within each score range of each anchor, ties by smaller id."""

    def __init__(self, anchors: Block, low: np.ndarray, high: np.ndarray, best: int, same_label: bool):
        self.anchors, self.low, self.high, self.best, self.same_label = anchors, low, high, best, same_label
        self.least = low.astype(float)
        self.kept = np.zeros((3, 0), np.int64)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, rows: Block) -> None:
        """Score the pairs whose interval reaches a range above the scores already kept there."""
        low, high = score_interval(self.anchors, rows)
        wanted = (self.anchors.labels[:, None] == rows.labels[None, :]) == self.same_label
        wanted &= self.anchors.ids[:, None] != rows.ids[None, :]
        reached = np.zeros_like(wanted)
        for slot in range(self.low.shape[1]):
            reached |= (high >= self.least[:, slot, None]) & (low <= self.high[:, slot, None])
        anchor, row = np.nonzero(wanted & reached)
        score = np.einsum("ij,ij->i", self.anchors.vectors[anchor], rows.vectors[row], dtype=np.int64)
        for slot in range(self.low.shape[1]):
            fits = (score >= self.least[anchor, slot]) & (score <= self.high[anchor, slot])
            key = anchor[fits] * self.low.shape[1] + slot
            self.waiting.append(np.stack([key, score[fits], rows.ids[row[fits]]]))
            self.n_waiting += len(key)
        if self.n_waiting > max(self.kept.shape[1], PAIRS_AT_ONCE // 8):
            self.settle()

    def settle(self) -> None:
        found = np.concatenate([self.kept, *self.waiting], axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.kept = found[:, place < self.best]
        self.waiting, self.n_waiting = [], 0
        last = found[:, place == self.best - 1]
        self.least.ravel()[last[0]] = last[1]

    def result(self) -> pa.RecordBatch:
        self.settle()
        anchor, slot = np.divmod(self.kept[0], self.low.shape[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.anchors.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(self.kept[1]), pa.array(self.kept[2])],
            ["anchor_id", "slot", "score", "vec_id"])


def _unrepeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches in order of kind and id, cut where the kind changes, with the first row of each id only."""
    last = None
    for batch in batches:
        kind, ids = batch.column("is_row").to_numpy(zero_copy_only=False), batch.column("vec_id").to_numpy()
        new = np.append(last != (kind[0], ids[0]), (kind[1:] != kind[:-1]) | (ids[1:] != ids[:-1])) if len(ids) else np.zeros(0, bool)
        last = (kind[-1], ids[-1]) if len(ids) else last
        for which in (False, True):
            if (chosen := new & (kind == which)).any():
                yield pa.Table.from_batches([batch]).filter(pa.array(chosen))


def best_scores(anchors: DataFrame, rows: DataFrame, dimensions: int, best: int, same_label: bool) -> DataFrame:
    """The ``best`` rows of the same or of other labels in each score range of each anchor.

    ``anchors`` and ``rows`` are encoded; ``anchors`` also has ``low`` and ``high``,
    equally long arrays of range ends.  Result: ``anchor_id, slot`` (the range's
    place), ``score, vec_id, rank`` from 1.
    """
    blocks = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    hashed = F.xxhash64("vec_id")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    no_range = F.lit(None).cast("array<long>")
    dealt = (
        anchors.withColumn("is_row", F.lit(False)).withColumn("block", F.pmod(hashed, F.lit(blocks)).cast("int")).withColumn("part", each(ROW_PARTS))
        .unionByName(rows.select("*", no_range.alias("low"), no_range.alias("high"), F.lit(True).alias("is_row"), each(blocks).alias("block"),
                                 F.pmod(hashed, F.lit(ROW_PARTS)).cast("int").alias("part")))
        .repartitionById(ROW_PARTS * blocks, F.col("part") * blocks + F.col("block"))
        .sortWithinPartitions("is_row", "vec_id", "label", "vector")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, found = [], None
        for table in _unrepeated(batches):
            if not table.column("is_row")[0].as_py():
                block.append(table)
                continue
            if not block:
                return
            if found is None:
                held = pa.concat_tables(block)
                ends = [np.array(held.column(name).to_pylist(), np.int64).reshape(len(held), -1) for name in ("low", "high")]
                found = Shortlist(Block(held, dimensions), *ends, best, same_label)
            part = Block(table, dimensions)
            step = max(1, PAIRS_AT_ONCE // len(found.anchors.ids))
            for start in range(0, len(part.ids), step):
                found.add(part.part(slice(start, start + step)))
        if found:
            yield found.result()

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return dealt.drop("block", "part").mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def encoded(rows: DataFrame, dimensions: int) -> DataFrame:
    """Integer vectors with their codes and factors, for rows of ``vec_id, label, vector``."""
    turn = rotation(dimensions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column("vector").to_pylist()
            vectors = np.zeros((len(given), dimensions))
            for i, vector in enumerate(given):
                vectors[i, :len(vector)] = vector
            vectors = np.floor(STEPS * vectors)
            codes, factors = encode(vectors, turn)
            binary = [pa.array([row.tobytes() for row in values], pa.binary()) for values in (vectors.astype(np.int32), codes, factors)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *binary],
                                             ["vec_id", "label", "vector", "codes", "factors"])

    return rows.mapInArrow(run, ENCODED)


def hard_negatives(rows: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For anchors and their nearest rows of the same label, the nearest rows of other labels that score clearly less.

    Anchors are the rows whose id is divisible by ``every``.  Components count in
    whole steps of 1/256, rounded down; a score is the integer inner product, and
    of equal scores the smaller id comes first.  An anchor's positives are its
    first ``positives`` other rows of its label.  For each the first ``negatives``
    rows of other labels are returned that score from ``least_percent`` to
    ``most_percent`` of the positive's score; a positive of negative score has none.

    Result: ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.  Rows without an id, label or vector, or
    with a NULL or non-finite component, take no part.  Of rows that repeat an id
    the one with the smallest label and vector counts.  Shorter vectors are
    padded with zeros.  Components must lie within 2**23 of zero.  Other columns
    are ignored; an empty input gives an empty result.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
    dimensions = valid.agg(F.max(F.size(vector_col))).first()[0] or 1
    coded = stored(encoded(valid.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                                        F.col(vector_col).cast("array<double>").alias("vector")), dimensions), "encoded_vectors")
    anchors = coded.where(F.col("vec_id") % every == 0)
    whole = anchors.withColumn("low", F.array(F.lit(-2**62))).withColumn("high", F.array(F.lit(2**62)))
    near = stored(best_scores(whole, coded, dimensions, positives, same_label=True).select(
        "anchor_id", (F.col("rank") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("slot", "positive_score"))).alias("p"))
    # Ranges of all anchors are equally many; the missing ones, and those of negative scores, are empty.
    score = lambda i: F.coalesce(F.get("p", F.lit(i))["positive_score"], F.lit(-1))
    low = lambda i: F.when(score(i) < 0, 1).otherwise(F.ceil(score(i) * least_percent / 100))
    high = lambda i: F.when(score(i) < 0, 0).otherwise(F.floor(score(i) * most_percent / 100))
    ranged = anchors.join(scores, "vec_id").select(
        anchors.columns + [F.array(*(end(i).cast("long") for i in range(positives))).alias(name) for name, end in (("low", low), ("high", high))])
    found = best_scores(ranged, coded, dimensions, negatives, same_label=False)
    return found.join(near, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
