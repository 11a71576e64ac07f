"""Near-duplicate detection on 64-bit SimHash fingerprints with anchor points from a covering code.

Two 23-bit parts of a fingerprint are matched to the words of the perfect
binary Golay code, whose 4,096 words cover every part within three bits.  A
pair of nearest code words is an anchor.  Every fingerprint is filed once at
its own anchor and copied to every anchor within the covering radius plus the
allowed distance, so that any two fingerprints within that distance meet at an
anchor.  They are compared there on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelake.operators.components import connected_components

from .tables import stored

HASH_SEED = 42
# The Golay code: word length, covering radius, check bits and generator polynomial.
CODE_BITS, RADIUS, CHECK_BITS, GENERATOR = 23, 3, 11, 0b101011100011
PART_MASK = (1 << CODE_BITS) - 1
# Shingles hashed at a time, which bounds the memory that one very long text takes.
BLOCK = 65_536

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_OFFSETS = (np.arange(8) * 256).astype(np.int64)


# ---------------------------------------------------------------- fingerprints


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: bit i is set if it is set in over half of the shingles' hashes.

    A-Z are lower-cased, words are runs without ASCII white space, and shingles
    are joined by a space.  A text of fewer words is one shingle; one without
    words, or NULL, gives zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    total = len(words) - shingle + 1
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK):
        size = min(BLOCK, total - start)
        grams = map(b" ".join, zip(*(words[start + i:start + i + size] for i in range(shingle))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(HASH_SEED)), dtype="<u8", count=size)
        by_byte = hashes.view(np.uint8).reshape(size, 8) + _BYTE_OFFSETS
        counts += (np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE).ravel()
    return int.from_bytes(np.packbits(counts * 2 > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the fingerprint as a signed 64-bit integer, one row per input row."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([source.schema["doc_id"], T.StructField("fp", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return source.mapInArrow(run, schema)


# ---------------------------------------------------------------- anchors


def _syndrome(word: int) -> int:
    """Remainder of a 23-bit word by the generator: zero for code words."""
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


def _syndrome_column(part: Column) -> Column:
    """``_syndrome`` as a Spark expression: each check bit is the parity of some bits of the part."""
    of_bit = [_syndrome(1 << bit) for bit in range(CODE_BITS)]
    out = F.lit(0)
    for check in range(CHECK_BITS):
        mask = sum(1 << bit for bit in range(CODE_BITS) if of_bit[bit] >> check & 1)
        out = out + F.shiftleft(F.bit_count(part.bitwiseAND(F.lit(mask))) % 2, check)
    return out.cast("int")


def _flips(spark, distance: int) -> DataFrame:
    """Bit patterns that lead from a part to the code words near it.

    ``syndrome, room, flip, excess``: for a part with this syndrome, ``part ^
    flip`` is a code word at ``excess`` bits beyond the covering radius, and
    ``excess <= room``.  The table has a fixed size for a given distance.
    """
    single = [_syndrome(1 << bit) for bit in range(CODE_BITS)]
    rows = []
    for weight in range(RADIUS + distance + 1):
        excess = max(0, weight - RADIUS)
        for bits in combinations(range(CODE_BITS), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= single[bit]
            flip = sum(1 << bit for bit in bits)
            rows += [(syndrome, room, flip, excess) for room in range(excess, distance + 1)]
    table = pa.Table.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.int64(), pa.int32()))],
        ["syndrome", "room", "flip", "excess"])
    return spark.createDataFrame(table)


def near_anchors(fps: DataFrame, distance: int) -> DataFrame:
    """``fp, anchor`` for every anchor within the covering radius plus ``distance`` of each fingerprint.

    With distance 0 that is the fingerprint's own anchor alone, as the code is perfect.
    """
    flips = _flips(fps.sparkSession, distance)
    low = F.col("fp").bitwiseAND(F.lit(PART_MASK))
    high = F.shiftrightunsigned("fp", CODE_BITS).bitwiseAND(F.lit(PART_MASK))
    of_low = flips.where(F.col("room") == distance).select(
        F.col("syndrome").alias("low_syndrome"), F.col("flip").alias("low_flip"), (distance - F.col("excess")).alias("room"))
    of_high = flips.select(F.col("syndrome").alias("high_syndrome"), "room", F.col("flip").alias("high_flip"))
    low_word = F.col("low").bitwiseXOR(F.col("low_flip"))
    high_word = F.col("high").bitwiseXOR(F.col("high_flip"))
    return (
        fps.select("fp", low.alias("low"), high.alias("high"), _syndrome_column(low).alias("low_syndrome"),
                   _syndrome_column(high).alias("high_syndrome"))
        .join(F.broadcast(of_low), "low_syndrome")
        .join(F.broadcast(of_high), ["high_syndrome", "room"])
        .select("fp", low_word.bitwiseOR(F.shiftleft(high_word, CODE_BITS)).alias("anchor"))
    )


def near_pairs(fps: DataFrame, distance: int) -> DataFrame:
    """``fp, other`` once for every two distinct fingerprints that differ in at most ``distance`` bits."""
    homes = near_anchors(fps, 0).withColumnRenamed("fp", "other")
    apart = F.bit_count(F.col("fp").bitwiseXOR(F.col("other")))
    near = (F.col("fp") < F.col("other")) & (apart <= distance)
    return near_anchors(fps, distance).alias("c").join(
        homes.alias("h"), (F.col("c.anchor") == F.col("h.anchor")) & near).select("fp", "other")


# ---------------------------------------------------------------- groups


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in the group.  Equal fingerprints are
    compared once, whatever the number of documents that share them.  Texts
    without words, NULL ones included, have fingerprint zero and are linked like
    any other.  Repeated rows give repeated result rows; other columns of the
    input are ignored; an empty input gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "fingerprint_classes")
    pairs = near_pairs(classes.select("fp"), distance).select(F.col("fp").alias("u"), F.col("other").alias("v"))
    below = connected_components(pairs)
    members = below.unionByName(below.select(F.col("component").alias("node"), "component").distinct())
    linked = members.join(classes, F.col("node") == F.col("fp")).select("fp", "component", "least")
    smallest = linked.groupBy("component").agg(F.min("least").alias("group_least"))
    groups = classes.join(linked.select("fp", "component").join(smallest, "component"), "fp", "left").select(
        "fp", F.coalesce("group_least", "least").alias("component_id"))
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that have the smallest id of their group, with all their columns.

    Rows that repeat an id stay or go together; rows without an id stay.
    """
    groups = near_duplicates(docs, shingle, distance, id_col, text_col)
    dropped = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_col)).distinct(), "near_copies")
    return docs.join(dropped, id_col, "left_anti").select(docs.columns)
