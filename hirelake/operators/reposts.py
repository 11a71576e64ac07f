"""Postings that are the same job posted again under another link."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import WS_CLASS, let, strip
from ..sources.tables import stored
from .components import connected_components

RUN_WORDS = 3
# Least share of word runs in common, in percent, so that it is compared in whole numbers.
LEAST_PERCENT = 80
# Slots in which runs are counted to tell rare from frequent ones; the table of counts stays this small for any input.
FREQUENCY_SLOTS = 1 << 16
# 64-bit words of parity bits per text.
PARITY_WORDS = 4


def _word_runs(text: Column) -> Column:
    """Hashes of the distinct runs of ``RUN_WORDS`` words, sorted; empty for shorter texts."""
    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - RUN_WORDS + 1)
        hashes = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice(words, i, RUN_WORDS), " ")))
        return F.when(F.size(words) >= RUN_WORDS, F.sort_array(F.array_distinct(hashes)))

    found = let(F.split(strip(F.lower(text)), f"(?U){WS_CLASS}+"), runs)
    return F.coalesce(found, F.array().cast("array<bigint>"))


def _frequencies(texts: DataFrame) -> Column:
    """How many texts hold the runs of each of ``FREQUENCY_SLOTS`` slots, as an array that Spark looks up once per query."""
    counts = texts.select(F.explode(F.transform("keys", _slot)).alias("slot")).groupBy("slot").agg(F.count("*").alias("texts"))
    slots = texts.sparkSession.range(FREQUENCY_SLOTS).select(F.col("id").cast("int").alias("slot")).join(counts, "slot", "left")
    ordered = F.array_sort(F.collect_list(F.struct("slot", F.coalesce("texts", F.lit(0)).alias("texts"))))
    return slots.agg(F.transform(ordered, lambda s: s["texts"])).scalar()


def _slot(key: Column) -> Column:
    return F.pmod(key, F.lit(FREQUENCY_SLOTS)).cast("int")


def _parities(keys: str) -> list[Column]:
    """For each of 256 slots, one bit: whether an odd number of the runs falls into it."""
    def word(n: int) -> Column:
        bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(k, 8), F.lit(64)).cast("int"))
        own = F.filter(keys, lambda k: F.pmod(k, F.lit(PARITY_WORDS)) == n)
        return F.aggregate(own, F.lit(0).cast("bigint"), lambda bits, k: bits.bitwiseXOR(bit(k)))

    return [word(n).alias(f"bits{n}") for n in range(PARITY_WORDS)]


def similar_texts(texts: DataFrame) -> DataFrame:
    """``u, v`` for every two texts of one company that share enough word runs.

    ``texts`` has ``node`` (a number), ``company, runs``.  Two such texts must
    share one of the rarest runs of each: with n runs, the first n - ceil(0.8 n) + 1
    in an order that is the same for all.  Where two texts meet, their sizes and
    parity bits are compared at once: every slot whose bits differ stands for at
    least one run that only one text holds, so no similar pair is turned away and
    hardly any other is written.  What is left is compared in full.
    """
    keyed = texts.select("node", F.transform("runs", lambda r: F.xxhash64("company", r)).alias("keys"))
    keyed = keyed.withColumn("texts_with", _frequencies(keyed))
    n = F.size("keys")
    by_rarity = F.sort_array(F.transform("keys", lambda k: F.struct(F.get("texts_with", _slot(k)).alias("texts"), k.alias("key"))))
    rarest = F.slice(by_rarity, F.lit(1), (n - F.ceil(n * LEAST_PERCENT / 100) + 1).cast("int"))
    sketches = stored(keyed.select("node", n.alias("n"), *_parities("keys"), F.transform(rarest, lambda r: r["key"]).alias("rarest")), "text_sketches")
    met = sketches.withColumn("key", F.explode("rarest")).drop("rarest")
    u, v = met.alias("u"), met.alias("v")
    sizes = (F.col("u.n") * 100 >= F.col("v.n") * LEAST_PERCENT) & (F.col("v.n") * 100 >= F.col("u.n") * LEAST_PERCENT)
    differing = sum((F.bit_count(F.col(f"u.bits{i}").bitwiseXOR(F.col(f"v.bits{i}"))) for i in range(PARITY_WORDS)), F.lit(0))
    close = differing * (100 + LEAST_PERCENT) <= (F.col("u.n") + F.col("v.n")) * (100 - LEAST_PERCENT)
    pairs = u.join(v, (F.col("u.key") == F.col("v.key")) & (F.col("u.node") < F.col("v.node")) & sizes & close)
    # Written first, so that Spark knows how few pairs there are before it joins the texts to them.
    pairs = stored(pairs.select(F.col("u.node").alias("u"), F.col("v.node").alias("v")).distinct(), "close_texts")
    of = [texts.select(F.col("node").alias(r), F.col("company").alias(f"company_{r}"), F.col("runs").alias(f"runs_{r}")) for r in ("u", "v")]
    both = F.size(F.array_intersect("runs_u", "runs_v"))
    either = F.size("runs_u") + F.size("runs_v") - both
    same = (F.col("company_u") == F.col("company_v")) & (both * 100 >= either * LEAST_PERCENT)
    return pairs.join(of[0], "u").join(of[1], "v").where(same).select("u", "v")


def repost_groups(postings: DataFrame) -> DataFrame:
    """Groups of two or more postings of one company whose descriptions are nearly the same.

    Descriptions match when they share at least 80% of their distinct runs of
    three words; a group holds all that are linked by matches.  ``group_id`` is the
    least id in it.  Equal descriptions are compared once, however often they
    were posted; descriptions under three words match nothing.
    """
    rows = postings.select("id", F.lower(strip("company")).alias("company"), _word_runs(F.col("description")).alias("runs"))
    text_key = F.sha2(F.concat_ws("\n", "company", F.col("runs").cast("array<string>")), 256)
    # Filtered after writing: a filter before it would make every text's runs once more.
    rows = stored(rows.withColumn("text_key", text_key), "posting_word_runs").where((F.size("runs") > 0) & F.col("company").isNotNull())
    texts = stored(rows.groupBy("text_key").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"), F.any_value("company").alias("company"), F.any_value("runs").alias("runs"))
        .withColumn("node", F.monotonically_increasing_id()), "distinct_descriptions")
    linked = connected_components(similar_texts(texts.select("node", "company", "runs")))
    grouped = texts.select("node", "text_key", "copies", "rep").join(linked, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    groups = grouped.groupBy("component").agg(F.min("rep").alias("group_id"), F.sum("copies").alias("members")).where("members > 1")
    members = grouped.select("text_key", "component").join(groups, "component")
    return rows.select("id", "text_key").join(members, "text_key").select("id", "group_id", "members")
