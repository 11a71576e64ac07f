"""The language-model operators as jobs over a folder of tables, each called with (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.session import scratch_path

from . import decontamination, exact_dedup, language_id, main_text, packing, periodic_runs
from . import personal_data, repeated_passages, simhash, token_counts, warc
from .tables import read


def held_out() -> Column:
    """Documents kept out of training, by a checksum of their id, to measure accuracy on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def exact_copies(spark: SparkSession, d: str) -> DataFrame:
    """Which document of each group of identical texts stays, for every document."""
    return exact_dedup.find_copies(read(spark, d, "documents"))


def page_text(spark: SparkSession, d: str) -> DataFrame:
    """Main text of every captured page."""
    return main_text.extract(read(spark, d, "pages"))


def document_languages(spark: SparkSession, d: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read(spark, d, "documents")
    model = language_id.train(docs.where(~held_out()))
    return language_id.identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits_per_byte")


def token_totals(spark: SparkSession, d: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return token_counts.count_tokens(read(spark, d, "documents"), "byte_bpe_50k.json", limit=512)


def personal_data_spans(spark: SparkSession, d: str) -> DataFrame:
    """Personal data and disclosing terms in every document, with counts and a digest of the patterns' spans."""
    found = personal_data.find_personal_data(read(spark, d, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.joined(F.col("base")), 256).alias("base_sha256"),
        personal_data.joined(F.array_sort(F.concat("base", "terms"))).alias("spans"), F.size("terms").cast("long").alias("n_terms"))


def benchmark_leaks(spark: SparkSession, d: str) -> DataFrame:
    """Every document that holds a benchmark item, verbatim or with other numbers, names or units."""
    return decontamination.find_leaks(read(spark, d, "documents"), read(spark, d, "benchmark"))


def page_archive(spark: SparkSession, d: str) -> DataFrame:
    """Archive every page as a WARC record and list the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read(spark, d, "pages"), path, least_bytes=0)
    return warc.payloads(warc.read_chunks(spark, path)).select(
        F.col("page_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "intact")


def packed_sequences(spark: SparkSession, d: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 4,096 tokens."""
    pieces = packing.pack(read(spark, d, "documents"), "word_bpe_49k.json", window=4096, end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, d: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, d, "documents"), shingle=3, distance=2)


def documents_without_repeats(spark: SparkSession, d: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that an earlier one has."""
    left = repeated_passages.remove_repeats(read(spark, d, "documents"), length=50)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def periodic_passages(docs: DataFrame) -> DataFrame:
    """Per document, how many periodic runs of words it has, the one that repeats most often, and digests of all runs and of the text without them."""
    more = lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best)
    found = periodic_runs.collapse_runs(docs, least_words=24, least_periods=3).withColumn("most", F.reduce("runs", F.get("runs", F.lit(0)), more))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
