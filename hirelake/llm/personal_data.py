r"""Personal data in texts, and the words that would still give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  Masking them is not enough where another word of the document occurs
almost only with one of them.  How much a term tells about an entity is measured
on the corpus as pointwise mutual information; a term that tells more than a set
share of what the entity itself would is marked too.  That holds for entities
that occur once as well: whoever searches the corpus for a term that hardly
occurs elsewhere finds their document.  All of it is Spark expressions.

Patterns start with ``\G|(?<!...)`` where an attempt inside a run of characters
fails whenever the one at its start does; that keeps long runs linear.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import join_nullsafe, stored, text_or_empty

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A text without these holds no match.
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
KINDS = list(PATTERNS)
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# The share of an entity's own information from which a term discloses it.
DISCLOSURE = 0.8
# Where a word starts and ends; the parts of an e-mail address are no words.
START, END = r"(?<![^\s(\"'])", r"(?=[\s.,;:!?)\"']|\z)(?![^\s(\"']*@)"
# What follows the first letter of a word: letters and digits, with single hyphens and apostrophes between them.
MORE = r"(?:['’-]?[\p{L}\p{M}\p{N}])"
WORD = rf"{START}\p{{L}}{MORE}++{END}"
# Words that can disclose: of two letters only names, written with a capital or in a script without case.
TERM = rf"{START}(?:\p{{L}}{MORE}{{2,}}+|[\p{{Lu}}\p{{Lt}}\p{{Lo}}]\p{{L}}){END}"
# Elements that one step of a running total copies at most.
BLOCK = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts double."""
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
    counted = F.transform(values, lambda v, i: F.when(i % 2 == 0, v).when(v > 4, v * 2 - 9).otherwise(v * 2))
    return F.aggregate(counted, F.lit(0), lambda a, v: a + v) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(length.between(12, 19), _luhn(_digits(value))).otherwise(F.lit(False))
    if kind == "phone":
        return length.between(9, 15)
    return F.lit(True)


def _given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, merge: Callable[[Column, Column], Column], levels: int = 3) -> Column:
    """For every element of an array of integers, all elements before it merged, starting from 0.

    An array grows by copying, so totals are built in blocks, then over blocks.
    """
    def scan(block: Column, start: Column) -> Column:
        return F.aggregate(block, F.array(start), lambda seen, v: F.array_append(seen, merge(F.element_at(seen, -1), v)))

    def in_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge))
        return F.flatten(F.zip_with(blocks, running(totals, merge, levels - 1), lambda block, start: F.slice(scan(block, start), 1, F.size(block))))

    if levels == 1:
        return _given(values, lambda v: F.slice(scan(v, F.lit(0)), 1, F.size(v)))
    return _given(values, lambda v: F.when(F.size(v) <= BLOCK, F.slice(scan(v, F.lit(0)), 1, F.size(v))).otherwise(
        _given(F.transform(F.sequence(F.lit(1), F.size(v), F.lit(BLOCK)), lambda i: F.slice(v, i, BLOCK)), in_blocks)))


def matches(text: Column, pattern: Column, kind: str, order: int) -> Column:
    """Every match as (start, order, kind, end, value), positions in code points.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    def located(parts: Column) -> Column:
        lengths = F.transform(parts, lambda p: F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0)))
        found = F.zip_with(parts, running(lengths, lambda a, b: a + b), lambda p, at: F.struct(
            (at + F.length(p["gap"])).alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"),
            (at + F.length(p["gap"]) + F.length(p["value"])).alias("end"), p["value"].alias("value")))
        return F.filter(found, lambda m: m["value"].isNotNull())

    return _given(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("value")), located)


def base_spans(text: Column) -> Column:
    """Valid matches of all patterns, by start and then by kind as listed."""
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int,value:string>>")
    found = []
    for order, kind in enumerate(KINDS):
        valid = F.filter(matches(text, F.lit(PATTERNS[kind]), kind, order), lambda m: _valid(kind, m["value"]))
        found.append(F.when(text.rlike(NEEDS[kind]), valid).otherwise(none))
    return F.array_sort(F.concat(*found))


def _words(pattern: str) -> Column:
    return F.explode(F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.lower))).alias("term")


def disclosing_terms(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``id, text_key, terms``: per document, a pattern of the terms that disclose an entity in it.

    ``docs`` has the ``text`` of the whole corpus.  ``spans`` has ``row, id,
    text_key, text, spans`` of the documents with entities, where ``row`` differs
    for rows that repeat a document.  With p the share of documents, a term t tells
    log(p(c,t) / (p(c) p(t))) about an entity c, which itself holds -log p(c).

    Entities that occur in the same documents are told by the same terms, so
    they are counted as one.  The pattern branches by first letters, so that a
    word is compared with few terms.
    """
    key = ["id", "text_key"]
    total = docs.count()
    names = F.array_distinct(F.transform("spans", lambda s: F.lower(F.concat_ws(":", s["kind"], s["value"]))))
    holders = spans.groupBy(*key).agg(F.min("row").alias("row"), F.count("*").alias("copies"), F.any_value(names).alias("entities"))
    entities = holders.select("row", *key, "copies", F.explode("entities").alias("entity"))
    places = entities.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.bit_xor(F.xxhash64(*key)).alias("place"))
    # What every document has tells nothing about any of them.
    places = places.where(F.col("n_entity") < total)
    entities = stored(entities.join(places, "entity").select("row", *key, "copies", "place", "n_entity").distinct(), "entities")

    def discloses(n_both: Column, n_entity: Column) -> Column:
        told = F.log(n_both * total / (n_entity * F.col("n_term")))
        return told >= DISCLOSURE * F.log(total / n_entity)

    def may_disclose(n_entity: Column) -> Column:
        """Whether the term would do if the rarer of the two never occurred without the other."""
        return discloses(F.least(n_entity, "n_term"), n_entity)

    # The more frequent an entity, the more frequent are the terms that may disclose it.
    most = F.lit(entities.agg(F.max("n_entity")).first()[0]).cast("long")
    frequencies = docs.select(_words(WORD)).groupBy("term").agg(F.count("*").alias("n_term")).where(may_disclose(most))
    terms = spans.select("row", _words(TERM)).join(frequencies, "term")
    pairs = stored(terms.join(entities, "row").where(may_disclose(F.col("n_entity"))), "entity_terms")
    disclosing = pairs.groupBy("place", "n_entity", "term", "n_term").agg(F.sum("copies").alias("n_both")).where(
        discloses(F.col("n_both"), F.col("n_entity"))).select("place", "n_entity", "term")
    tree = pairs.join(disclosing, ["place", "n_entity", "term"]).repartition(*key).select(*key, F.col("term").alias("head"), F.lit("").alias("tail"))
    for length in (8, 6, 4, 2, 0):
        branches = F.collect_set(F.concat(F.expr(f"substring(head, {length + 1})"), "tail"))
        tree = tree.groupBy(*key, F.substring("head", 1, length).alias("start")).agg(
            F.concat(F.lit("(?:"), F.array_join(branches, "|"), F.lit(")")).alias("tail")).withColumnRenamed("start", "head")
    return tree.select(*key, F.col("tail").alias("terms"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of personal data and of disclosing terms, per input row.

    Result: ``doc_id, text_key`` (a hash of the text), ``base`` (spans of the
    four patterns) and ``terms`` (spans of disclosing terms, wherever they stand
    in the document).  Spans may overlap across kinds.  A NULL text counts as
    empty; rows without an entity have no spans; repeated rows get the same
    spans; other columns are ignored.
    """
    text = text_or_empty(text_col)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    spans = texts.select(F.monotonically_increasing_id().alias("row"), "id", "text_key", "text", base_spans(F.col("text")).alias("spans"))
    # Only the documents with entities are looked at again, so only their texts are kept.
    found = stored(spans.withColumn("text", F.when(F.size("spans") > 0, F.col("text"))), "personal_data")
    private = found.where(F.size("spans") > 0)
    terms = stored(disclosing_terms(texts, private), "disclosing_terms")
    pattern = F.concat(F.lit(f"(?iu){START}"), "terms", F.lit(END))
    none = F.array().cast(found.schema["spans"].dataType)
    disclosed = F.when(F.col("terms").isNotNull(), matches(F.col("text"), pattern, "term", len(KINDS))).otherwise(none)
    columns = F.col("id").alias("doc_id"), "text_key", F.col("spans").alias("base")
    return found.where(F.size("spans") == 0).select(*columns, none.alias("terms")).unionByName(
        join_nullsafe(private, terms, ["id", "text_key"], "left").select(*columns, disclosed.alias("terms")))


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def sanitize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with personal data generalised to its kind, as in ``[email]``, and disclosing terms removed.

    Of overlapping spans, the one that starts first decides.
    """
    text = text_or_empty(text_col)
    found = find_personal_data(docs, id_col, text_col).select(
        F.col("doc_id").alias("id"), "text_key", F.array_sort(F.concat("base", "terms")).alias("spans")).where(F.size("spans") > 0).distinct()
    rows = join_nullsafe(docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text")),
                         found, ["id", "text_key"], "left")

    def instead(span: Column, at: Column) -> Column:
        label = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.when(span["start"] >= at, F.concat(F.substring(F.col("text"), at + 1, span["start"] - at), label)).otherwise("")

    ends = F.transform("spans", lambda s: s["end"])
    clean = F.concat(F.array_join(F.zip_with("spans", running(ends, lambda a, b: F.greatest(a, b)), instead), ""),
                     F.substring(F.col("text"), F.array_max(ends) + 1, F.length("text")))
    columns = [F.coalesce("clean", F.col(f"doc.{c}")).alias(c) if c == text_col else F.col(f"doc.{c}") for c in docs.columns]
    return rows.withColumn("clean", clean).select(*columns)
