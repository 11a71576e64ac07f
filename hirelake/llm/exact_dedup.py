"""Exact duplicate removal that treats very frequent texts apart from the rest.

A text that makes up a large share of the corpus would send its copies to one
shuffle partition.  A Misra-Gries summary (Spark's frequent-items sketch) finds
the digests that may be that frequent, one exact aggregate verifies them and
picks their winner, and the few winners are broadcast so that their copies are
settled where they are read.  What is left has no large group by the sketch's
guarantee and goes through an ordinary shuffle on the digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import stored, text_or_empty

# Counters of the frequent-items summary: a digest that it misses has under about 1/1500 of the rows.
TRACKED = 2048
# Most frequent digests taken from the summary, which bounds the broadcast table.
HEAVY = 512
# Tasks' summaries are first merged in this many groups.
MERGE_GROUPS = 64

# The same classification as one DuckDB statement over `documents`.
EXACT_COPIES_SQL = """
select doc_id, max(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id = max(doc_id) over w as kept, sha256(coalesce(text, '')) as text_sha256
from documents window w as (partition by coalesce(text, ''))
"""


def _digest(text_col: str):
    return F.sha2(text_or_empty(text_col), 256)


def frequent_digests(digests: DataFrame) -> DataFrame:
    """Verified winners of the most frequent digests: at most ``HEAVY`` rows.

    ``digests`` has ``id``, ``row`` and ``digest``; the result has ``digest``,
    ``heavy_keep`` (the struct of the largest id and its row) and ``heavy_size``.
    """
    summaries = digests.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(digest, {TRACKED})").alias("summary"))
    # Grouped by a constant, as the function fails on tasks without rows when nothing is grouped.
    merged = summaries.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(summary, {TRACKED})").alias("summary"))
    candidates = merged.select(F.explode(F.expr(f"approx_top_k_estimate(summary, {HEAVY})")).alias("top")).select(
        F.col("top.item").alias("digest"))
    return (
        digests.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.max(F.struct("id", "row")).alias("heavy_keep"), F.count("*").alias("heavy_size"))
        .where("heavy_size > 1")
    )


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classify every row as kept or as a copy of a kept one.

    Texts are equal when identical; a NULL text counts as empty.  Of equal
    texts the row with the largest id stays; when rows repeat that id, exactly
    one of them stays.  NULL ids sort below all others.  One row per input row:
    ``doc_id, keep_id, group_size, kept, text_sha256``.  Other columns of the
    input are ignored, and an empty input gives an empty result.
    """
    digests = stored(
        docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), _digest(text_col).alias("digest")),
        "text_digests",
    )
    heavy = stored(frequent_digests(digests), "frequent_digests")
    marked = digests.join(F.broadcast(heavy), "digest", "left")
    group = Window.partitionBy("digest")
    frequent = marked.where(F.col("heavy_size").isNotNull())
    rest = marked.where(F.col("heavy_size").isNull()).select(
        "digest", "id", "row", F.max(F.struct("id", "row")).over(group).alias("heavy_keep"),
        F.count("*").over(group).alias("heavy_size"))
    return frequent.unionByName(rest).select(
        F.col("id").alias("doc_id"),
        F.col("heavy_keep.id").alias("keep_id"),
        F.col("heavy_size").alias("group_size"),
        (F.col("row") == F.col("heavy_keep.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps, with all their columns.

    Copies of frequent texts are dropped where they are read; the other rows
    cross one shuffle on the digest.  Rows that repeat the winner's id and text
    leave one row, the one whose columns hash highest.
    """
    digests = stored(
        docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), _digest(text_col).alias("digest")),
        "text_digests",
    )
    heavy = stored(frequent_digests(digests), "frequent_digests")
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), _digest(text_col).alias("digest"))
    left = rows.join(F.broadcast(heavy), "digest", "left").where(
        F.col("heavy_size").isNull() | F.col("id").eqNullSafe(F.col("heavy_keep.id")))
    best = Window.partitionBy("digest").orderBy(F.col("id").desc_nulls_last(), F.xxhash64("doc").desc())
    return left.withColumn("rank", F.row_number().over(best)).where("rank = 1").select("doc.*")
