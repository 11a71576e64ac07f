"""Personal data against Python's own pattern matching; all names, addresses and numbers are made up for these tests."""

import random
import re

from pyspark.sql import functions as F

from hirelake.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans_equal_plain_matching(spark):
    random.seed(11)
    parts = ["a.b@c.example", "10.0.0.7", "999.1.1.1", "4111 1111 1111 1111", "+49 30 1234567", "@", ".", "-", " ", " ", "😀", "é", "7", "12", "x@y", "+1 (2"]
    texts = ["".join(random.choices(parts, k=random.randrange(40))) for _ in range(300)]
    texts += ["".join(random.choices(parts, k=n)) for n in (64, 65, 4000, 9000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in docs.select("text", personal_data.base_spans(F.col("text")).alias("spans")).collect():
        expected = sorted((m.start(), i, kind, m.end()) for i, (kind, p) in enumerate(PATTERNS.items())
                          for m in re.finditer(p, r.text) if valid(kind, m[0]))
        assert [(s.start, s.order, s.kind, s.end) for s in r.spans] == expected


def test_totals_over_several_levels_of_blocks(spark):
    sums = personal_data.running(F.sequence(F.lit(1), F.col("id").cast("int")), lambda a, b: a + b)
    for r in spark.createDataFrame([(n,) for n in (1, 64, 65, 4096, 5000)], "id long").select("id", sums.alias("sums")).collect():
        assert r.sums == [i * (i + 1) // 2 for i in range(r.id)]


def test_texts_full_of_addresses_and_rare_words(spark):
    text = " ".join(f"name{i}x a{i}@b.example" for i in range(30000))
    rows = [(1, text)] + [(10 + i, "the report wrote to today") for i in range(40)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found[1].base) == len(found[1].terms) == 30000
    last = found[1].base[-1]
    assert text[last.start:last.end] == "a29999@b.example"


def test_names_with_hyphens_apostrophes_and_digits_disclose(spark):
    rows = [(1, "Jean-Luc Quenneville-Roy of O'Hara2 wrote to q@q.example today")] + [(10 + i, "the report of today wrote to") for i in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: [s.value for s in r.terms] for r in found.collect() if r.terms} == {1: ["Jean-Luc", "Quenneville-Roy", "O'Hara2"]}


def test_repeated_rows_null_ids_and_null_texts(spark):
    rows = [(1, "Quenneville wrote to q@q.example"), (1, "Quenneville wrote to q@q.example"), (None, "Ostrowski has 10.0.0.7"),
            (None, "Ostrowski has 10.0.0.7"), (None, None), (1, None), (2, "")] + [(10 + i, "the report wrote to has") for i in range(60)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    spans = [(r.doc_id, [s.value for s in r.base], [s.value for s in r.terms]) for r in found.collect()]
    assert len(spans) == len(rows)
    marked = [(1, ["q@q.example"], ["Quenneville"]), (None, ["10.0.0.7"], ["Ostrowski"])]
    assert [spans.count(m) for m in marked] == [2, 2] and sum(bool(base or terms) for _, base, terms in spans) == 4


def test_terms_of_a_rare_entity_beside_a_frequent_one(spark):
    """A term may be common enough for the frequent entity and still too common for the rare one."""
    rows = [(i, f"Desk {'Helpline' if i < 20 else 'report'} at help@q.example") for i in range(40)]
    rows += [(100 + i, "Desk report at") for i in range(400)] + [(500, "Desk Helpline at a@b.example")]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect() if "Helpline" in [s.value for s in r.terms]} == set(range(20))


def test_texts_without_personal_data_are_not_shuffled(spark):
    docs = spark.createDataFrame([(1, "write to q@q.example")] + [(10 + i, "the report of today") for i in range(40)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        plan = personal_data.find_personal_data(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = [part.partition("Scan ") for part in plan.split("Exchange hashpartitioning")[1:]]
    with_text = [steps for steps, _, scan in shuffled if "text#" in scan.split("]")[0]]
    assert with_text and all(re.search(r"Filter .*size\(spans#\d+, \w+\) > 0", steps) for steps in with_text)


def test_sanitized_text_keeps_what_lies_between_spans(spark):
    text = "a@b.example, 10.0.0.7 " * 200 + "end"
    clean = personal_data.sanitize(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().text
    assert clean == "[email], [ip] " * 200 + "end"
