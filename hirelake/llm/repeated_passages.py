"""Removal of byte passages that an earlier document also holds, by a radix sort of all windows.

Every window of ``length`` bytes is a suffix read no deeper than that.  Windows
are sorted digit by digit, the most significant one first, and after each digit
those leave whose group holds a single document:

1. The first digit is the window's anchor, the ``ANCHOR`` bytes in it whose hash
   is smallest.  Windows next to each other mostly share their anchor, so one
   record stands for all of them.
2. The second digit is the whole stretch under those windows.  Equal stretches
   settle all their windows at once.  Only the stretches at the ends of a
   repeated passage, which share an anchor but differ elsewhere, go on.
3. The last digit is the window itself: equal groups are the repeated windows.

Texts are kept in blocks of documents.  Records travel to the sort by digit and
come back as places in a block; the blocks themselves are never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.session import scratch_path

from .tables import stored, text_or_empty

# Bytes of a window that make its first digit.
ANCHOR = 16
# Bytes of text in one block; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
# Bytes of text whose windows one task sorts, on average.
BUCKET_BYTES = 16 << 20
# Records of one anchor from which its windows are first sorted within each block.
CROWD = 1 << 16
# Positions hashed at a time, and windows sorted at a time.
SLICE, PIECE = 1 << 17, 1 << 20

BLOCKS = "block long, doc_ids array<long>, sizes array<long>, text binary"
ANCHORS = "bucket int, block long, anchor array<long>, stretch array<long>, doc array<long>, spot array<int>, more array<short>"
PLACES = "block long, anchor array<long>, spot array<int>, more array<short>, state int"
STRETCHES = "bucket int, block long, anchor array<long>, doc array<long>, spot array<int>, more array<short>, bytes binary"
REMOVED, OPEN, CROWDED = 0, 1, 2

_MULTIPLIERS = [np.array([m], np.uint64) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]
_NO_ID = np.iinfo(np.int64).max


# ---------------------------------------------------------------- hashes


def _mixed(x: np.ndarray, y: np.ndarray, by: int = 0) -> np.ndarray:
    x = x * _MULTIPLIERS[by] + y
    x ^= x >> np.uint64(32)
    x *= _MULTIPLIERS[by + 1]
    x ^= x >> np.uint64(29)
    return x


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ``ANCHOR`` bytes from every position on, from hashes of half the length."""
    hashes, size = text.astype(np.uint64), 1
    while size < ANCHOR:
        hashes = _mixed(hashes[:-size], hashes[size:])
        size *= 2
    return hashes


def window_names(text: np.ndarray, starts: np.ndarray, length: int, by: int = 0) -> np.ndarray:
    """Hash of the ``length`` bytes from each start on."""
    words = np.zeros((len(starts), -(-length // 8) * 8), np.uint8)
    if len(starts):
        words[:, :length] = np.lib.stride_tricks.sliding_window_view(text, length)[starts]
    words = words.view(np.uint64)
    name = np.full(len(starts), length, np.uint64)
    for k in range(words.shape[1]):
        name = _mixed(name, words[:, k], by)
    return name


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


# ---------------------------------------------------------------- first digit


def anchored_stretches(text: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchor, first window and number of further windows of each row of windows with one anchor.

    ``text`` holds several texts of the given ``sizes``; no window spans two.
    """
    ends = np.repeat(np.cumsum(sizes), sizes)
    found = []
    for start in range(0, len(text) - length + 1, SLICE):
        part = text[start:start + SLICE + length - 1]
        hashes = _anchor_hashes(part)
        place = np.uint64((1 << 18) - 1)
        ranked = _mixed(hashes, hashes, 2) & ~place | np.arange(len(hashes), dtype=np.uint64)
        at = (_smallest(ranked, length - ANCHOR + 1) & place).astype(np.int64)
        windows = np.flatnonzero(np.arange(start, start + len(at)) + length <= ends[start:start + len(at)])
        if not len(windows):
            continue
        at = at[windows]
        first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (np.diff(windows) > 1)))
        more = np.diff(np.append(first, len(windows))) - 1
        found.append((hashes[at[first]], windows[first] + start, more))
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(part) for part in zip(*found))


def _batch(schema: str, **columns: list) -> pa.RecordBatch:
    """A record batch of the given Spark schema from lists of scalars or arrays."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()), "array<int>": pa.list_(pa.int32()),
             "array<short>": pa.list_(pa.int16())}
    fields = [field.split() for field in schema.split(", ")]
    arrays = [pa.array([v.view(np.int64) if isinstance(v, np.ndarray) and v.dtype == np.uint64 else v for v in columns[name]], kinds[kind])
              for name, kind in fields]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows as dictionaries with lists as numpy arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            cells = {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}
            yield {name: v.values.to_numpy() if isinstance(v, pa.ListScalar) and v.is_valid else v.as_py() for name, v in cells.items()}


def _by_bucket(anchors: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the records of each bucket."""
    bucket = (anchors >> np.uint64(16)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1).astype(np.uint64))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), order[edges[k]:edges[k + 1]]


def _find_anchors(blocks: DataFrame, length: int, buckets: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            text = np.frombuffer(row["text"], np.uint8)
            anchor, spot, more = anchored_stretches(text, row["sizes"], length)
            stretch = _mixed(window_names(text, spot, length), window_names(text, spot + more, length)) + more.astype(np.uint64)
            doc = np.repeat(row["doc_ids"], row["sizes"])[spot]
            for bucket, at in _by_bucket(anchor, buckets):
                yield _batch(ANCHORS, bucket=[bucket], block=[row["block"]], anchor=[anchor[at]], stretch=[stretch[at]], doc=[doc[at]],
                             spot=[spot[at]], more=[more[at]])

    return blocks.mapInArrow(run, ANCHORS)


# ---------------------------------------------------------------- second digit


class Records:
    """Records of one task's bucket as joined arrays, with the block that each came from."""

    def __init__(self, rows: list[dict], names: list[str]):
        sizes = [len(row["spot"]) for row in rows]
        self.blocks = np.array([row["block"] for row in rows], np.int64)
        self.source = np.repeat(np.arange(len(rows)), sizes)
        for name in names:
            setattr(self, name, np.concatenate([row[name] for row in rows]) if rows else np.zeros(0, np.int64))
        self.anchor = self.anchor.view(np.uint64)

    def places(self, at: np.ndarray, spot: np.ndarray, more: np.ndarray, state: int) -> Iterator[pa.RecordBatch]:
        """Tell the blocks of the records ``at`` the state of the places given for each."""
        order = np.argsort(self.source[at], kind="stable")
        edges = np.searchsorted(self.source[at][order], np.arange(len(self.blocks) + 1))
        for k in np.flatnonzero(np.diff(edges)):
            part = order[edges[k]:edges[k + 1]]
            anchor = self.anchor[at[part]] if state != REMOVED else self.anchor[:0]
            yield _batch(PLACES, block=[self.blocks[k]], anchor=[anchor], spot=[spot[part]], more=[more[part]], state=[state])


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """Where sorted rows differ from the row before in any key."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _match_stretches(anchors: DataFrame, buckets: int, crowd: int) -> DataFrame:
    """Tell each record whose anchor another document has whether its stretch is removed or must be looked at closer."""
    names = ["anchor", "stretch", "doc", "spot", "more"]

    def crowded(rows: list[dict]) -> np.ndarray:
        values, counts = np.unique(np.concatenate([row["anchor"] for row in rows]), return_counts=True)
        return values[counts > crowd]

    def parted(rows: list[dict], known: np.ndarray) -> tuple[list[dict], list[dict]]:
        """Rows without and with the records of known crowded anchors."""
        split = [(row, np.isin(row["anchor"], known)) for row in rows]
        return tuple([row | {n: row[n][inside == which] for n in names} for row, inside in split] for which in (False, True))

    def answer_crowded(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        r = Records(rows, names)
        yield from r.places(np.arange(len(r.spot)), r.spot, r.more, CROWDED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held, room = np.zeros(0, np.int64), [], 4 * PIECE
        for row in _rows(batches):
            held.append(row)
            room -= len(row["spot"])
            if room < 0:
                known = np.union1d(known, crowded(held))
                held, answered = parted(held, known)
                yield from answer_crowded(answered)
                room = 4 * PIECE
        if not held:
            return
        held, answered = parted(held, np.union1d(known, crowded(held)))
        yield from answer_crowded(answered)
        r = Records(held, names)
        if not len(r.spot):
            return
        order = np.lexsort((r.doc, r.stretch, r.anchor))
        anchor, stretch, doc = r.anchor[order], r.stretch[order], r.doc[order]
        groups, equal = _group_starts(anchor), _group_starts(anchor, stretch)
        sizes = np.diff(np.append(groups, len(order)))
        shared = np.repeat(np.minimum.reduceat(doc, groups) < np.maximum.reduceat(doc, groups), sizes)
        varied = np.repeat(np.diff(np.searchsorted(equal, np.append(groups, len(order)))) > 1, sizes)
        later = doc > np.repeat(doc[equal], np.diff(np.append(equal, len(order))))
        for state, told in ((REMOVED, shared & later), (OPEN, shared & varied & ~later)):
            at = order[told]
            yield from r.places(at, r.spot[at], r.more[at], state)

    return anchors.repartitionById(buckets, "bucket").mapInArrow(run, PLACES)


# ---------------------------------------------------------------- last digit


def _windows_of(spot: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window's start, and the record that it is of."""
    sizes = more.astype(np.int64) + 1
    record = np.repeat(np.arange(len(spot)), sizes)
    return spot[record] + np.arange(len(record)) - (np.cumsum(sizes) - sizes)[record], record


def _take_stretches(blocks: DataFrame, places: DataFrame, length: int, buckets: int) -> DataFrame:
    """Bytes of the stretches still open.  Those of crowded anchors are cut into windows, of which each block sends only its first document's."""

    def records(row: dict, text: np.ndarray, anchor: np.ndarray, doc: np.ndarray, spot: np.ndarray, more: np.ndarray) -> Iterator[pa.RecordBatch]:
        for bucket, at in _by_bucket(anchor, buckets):
            starts, _ = _windows_of(spot[at], more[at] + length - 1)
            yield _batch(STRETCHES, bucket=[bucket], block=[row["block"]], anchor=[anchor[at]], doc=[doc[at]], spot=[spot[at]], more=[more[at]],
                         bytes=[text[starts].tobytes()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            text = np.frombuffer(row["text"], np.uint8)
            doc = np.repeat(row["doc_ids"], row["sizes"])
            spot, more, anchor = row["spot"].astype(np.int64), row["more"].astype(np.int64), row["anchor"].view(np.uint64)
            open_ = row["state"] == OPEN
            yield from records(row, text, anchor[open_], doc[spot[open_]], spot[open_], more[open_])
            starts, _ = _windows_of(spot[~open_], more[~open_])
            if not len(starts):
                continue
            name = window_names(text, starts, length, by=1)
            order = np.lexsort((doc[starts], name))
            starts, name = starts[order], name[order]
            first = _group_starts(name)
            later = doc[starts] > np.repeat(doc[starts[first]], np.diff(np.append(first, len(name))))
            none = np.zeros(len(starts), np.int64)
            yield from records(row, text, name[~later], doc[starts[~later]], starts[~later], none[~later])
            if later.any():
                yield _batch(STRETCHES, bucket=[int(row["block"] % buckets)], block=[row["block"]], anchor=[none[later]], doc=[none[later]],
                             spot=[starts[later]], more=[none[later]], bytes=[None])

    return blocks.join(places.hint("shuffle_hash"), "block").mapInArrow(run, STRETCHES)


def _match_windows(stretches: DataFrame, buckets: int, length: int) -> DataFrame:
    """Places of all windows that a smaller document has too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _rows(batches):
            if row["bytes"] is None:
                settled = Records([row], ["anchor", "spot", "more"])
                yield from settled.places(np.arange(len(settled.spot)), settled.spot, settled.more, REMOVED)
            else:
                rows.append(row)
        if not rows:
            return
        r = Records(rows, ["anchor", "doc", "spot", "more"])
        text = np.frombuffer(b"".join(row["bytes"] for row in rows), np.uint8)
        sizes = r.more.astype(np.int64) + length
        offset = np.cumsum(sizes) - sizes
        order = np.argsort(r.anchor, kind="stable")
        groups = _group_starts(r.anchor[order])
        piece = np.cumsum(r.more[order].astype(np.int64) + 1)[groups] // PIECE
        for at in np.split(order, groups[_group_starts(piece)[1:]]):
            starts, record = _windows_of(offset[at], r.more[at])
            record = at[record]
            name, doc = window_names(text, starts, length), r.doc[record]
            by = np.lexsort((doc, name, r.anchor[record]))
            first = _group_starts(r.anchor[record][by], name[by])
            later = np.zeros(len(by), bool)
            later[by] = doc[by] > np.repeat(doc[by][first], np.diff(np.append(first, len(by))))
            starts, record = starts[later], record[later]
            if len(starts):
                runs = np.flatnonzero(np.append(True, (np.diff(starts) != 1) | (np.diff(record) != 0)))
                of = record[runs]
                yield from r.places(of, r.spot[of] + starts[runs] - offset[of], np.diff(np.append(runs, len(starts))) - 1, REMOVED)

    return stretches.repartitionById(buckets, "bucket").mapInArrow(run, PLACES)


# ---------------------------------------------------------------- texts


def _in_blocks(docs: DataFrame) -> DataFrame:
    """Texts gathered into blocks and kept as a table bucketed by block, so that joins leave them where they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.array([len(t.as_buffer()) for t in batch.column("text")], np.int64)
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            start = 0
            while start < len(sizes):
                count = max(1, int(np.searchsorted(np.cumsum(sizes[start:]), BLOCK_BYTES, "right")))
                text = b"".join(t.as_buffer() for t in batch.column("text")[start:start + count])
                yield _batch(BLOCKS, block=[number], doc_ids=[ids[start:start + count]], sizes=[sizes[start:start + count]], text=[text])
                number, start = number + 1, start + count

    spark = docs.sparkSession
    name = f"text_blocks_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = docs.mapInArrow(run, BLOCKS).write.format("parquet").option("compression", "zstd").option("path", scratch_path(spark, "llm", "text_blocks"))
    writer.bucketBy(buckets, "block").saveAsTable(name)
    blocks = spark.table(name)
    spark.sql(f"drop table {name}")  # the files stay, only the catalog forgets them
    return blocks


def _gathered(places: DataFrame) -> DataFrame:
    """One row per block with the joined lists of its places."""
    each = places.withColumn("state", F.array_repeat("state", F.size("spot")))
    return each.groupBy("block").agg(*(F.flatten(F.collect_list(name)).alias(name) for name in ("anchor", "spot", "more", "state")))


def remove_repeats(docs: DataFrame, length: int = 50, crowd: int = CROWD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Texts are taken as UTF-8 bytes, strings overlap freely but lie within one
    document, and all are judged on the texts as given.  Result, one row per
    input row: ``doc_id, n_bytes, n_removed, n_spans`` (runs of removed bytes) and
    ``kept``, the remaining bytes, which may begin or end inside a character.
    Ids are whole numbers; a NULL id counts as larger than any other.  Rows that
    repeat an id take nothing from each other.  A NULL text counts as empty;
    other columns are ignored; an empty input gives an empty result.

    ``crowd`` is the number of records with one anchor from which their windows
    are sorted within each block first.  It changes no result.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be {ANCHOR} or more")
    blocks = _in_blocks(docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).cast("binary").alias("text")))
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()[0] or 0
    buckets = total // BUCKET_BYTES + 1
    places = stored(_match_stretches(_find_anchors(blocks, length, buckets), buckets, crowd), "shared_stretches")
    windows = _match_windows(_take_stretches(blocks, _gathered(places.where(F.col("state") != REMOVED)), length, buckets), buckets, length)
    found = blocks.join(_gathered(places.where(F.col("state") == REMOVED).unionByName(windows)).hint("shuffle_hash"), "block", "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            text, sizes = np.frombuffer(row["text"], np.uint8), row["sizes"]
            ends = np.cumsum(sizes)
            edges = np.zeros(len(text) + 1, np.int64)
            if row["spot"] is not None:
                np.add.at(edges, row["spot"], 1)
                np.add.at(edges, row["spot"].astype(np.int64) + row["more"] + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            opening = (ends - sizes)[sizes > 0]
            begins[opening] = gone[opening]
            count = lambda flags: np.diff(np.append(0, np.cumsum(flags))[np.append(0, ends)])
            left = text[~gone].tobytes()
            cuts = np.append(0, np.cumsum(sizes - count(gone)))
            yield _batch(schema, doc_id=row["doc_ids"], n_bytes=sizes, n_removed=count(gone), n_spans=count(begins),
                         kept=[left[a:b] for a, b in zip(cuts[:-1], cuts[1:])])

    return found.mapInArrow(cut, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
