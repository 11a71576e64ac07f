"""Golden cases for the column rules, traced by hand from their definitions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hirelake import NS
from hirelake.functions import fields, html, replies, text, urls
from hirelake.operators import render


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text(spark):
    assert one_col(spark, ["\t a b \n", None, "x y　"], text.clean_text) == ["a b", "", "x y"]


def test_canonical_url(spark):
    got = one_col(spark, [" https://x.example/vacancy/12?a=1#t", "https://x.example/p#top", "  ", "?a=1", None],
                  urls.canonical_url)
    assert got == ["https://x.example/vacancy/12", "https://x.example/p#top", None, "", None]


def test_posting_number(spark):
    got = one_col(spark, ["https://x.example/vacancy/0012?a=1", "https://x.example/employer/12", "/vacancy/x/vacancy/7", ""],
                  urls.posting_number)
    assert got == ["0012", None, "7", None]


def test_city_text(spark):
    got = one_col(spark, ["Опубликована 5 мая 2025 в Астане.", "Опубликована в МОСКВЕ", "в Астане", None, ""],
                  fields.city_text)
    assert got == ["Астане", "Москве", NS, NS, NS]


SALARY_CASES = [
    ("от 300 000 до 500 000 ₸ на руки", "300000-500000 ₸", 300000, 500000),
    ("до 800 000 ₽", "до 800000 ₽", None, 800000),
    ("от 1000 USD до 2000 USD", "до 2000 $", None, 2000),
    ("от 400 000 ₸ до вычета налогов", "от 400000 ₸", 400000, None),
    ("от 300 000 ₸", "от 300 000 ₸", 300000, None),
    ("300 000 – 500 000 ₸", "500000 ₸", 500000, 500000),
    ("900 € или ₸", "900 €", 900, 900),
    ("1500 EUR", "1500 €", 1500, 1500),
    ("$1500", "1500 $", 1500, 1500),
    ("250000", "250000 ", 250000, 250000),
    ("по договорённости", " ", None, None),
    ("договорная", NS, None, None),
    (None, NS, None, None),
    ("", NS, None, None),
    ("НЕ УКАЗАНО", NS, None, None),
]


def test_salary_parts(spark):
    got = one_col(spark, [c[0] for c in SALARY_CASES], fields.salary_parts)
    for (raw, rng, lo, hi), row in zip(SALARY_CASES, got):
        assert row.salary_range == rng, raw
        assert row.salary_min == (Decimal(lo) if lo is not None else None), raw
        assert row.salary_max == (Decimal(hi) if hi is not None else None), raw


def test_salary_currency(spark):
    got = one_col(spark, ["1 ₽ $", "100 usd", "9 EUR", "5", None, "не указано"], fields.salary_currency)
    assert got == ["₽", "$", "€", "", None, None]


def test_labels(spark):
    assert one_col(spark, ["График: 5/2", "График:", NS, "5/2", None, "График: a График: b"], fields.schedule_clean) == [
        "5/2", "", NS, None, None, "a"]
    assert one_col(spark, ["РАБОЧИЕ ЧАСЫ: 8", "8", "Рабочие часы:", "x\nРабочие часы: 8", "", None], fields.hours_clean) == [
        "8", "8", NS, "x\nРабочие часы: 8", NS, NS]
    assert one_col(spark, ["Формат работы: удалённо или ГИБРИД", "Формат работы:", None], fields.format_clean) == [
        "Удалённо или гибрид", NS, NS]
    assert one_col(spark, ["SQL, ,Python ,SQL", "", ",", NS, None], fields.skills_clean) == [
        "SQL, Python, SQL", NS, NS, NS, NS]


def test_escape_and_bullets(spark):
    assert one_col(spark, ["C++ (v1.2)", None, "a\\b"], render.escape_markdown) == ["C\\+\\+ \\(v1\\.2\\)", "", "a\\b"]
    got = one_col(spark, ["'SQL'\n\nне указано\nA-B", "• SQL", None, "", NS], render.bullet_list)
    assert got == ["• SQL\n• A\\-B", "• • SQL", NS, NS, NS]


def test_envelope_text(spark):
    bodies = [
        '{"candidates":[{"content":{"parts":[{"text":" YES\\n"}]}}]}',
        '{"candidates":[]}',
        '{"candidates":[{"content":{"parts":[{"text":5}]}}]}',
        "upstream connect error",
        None,
    ]
    assert one_col(spark, bodies, replies.envelope_text) == [" YES\n", "", "", "", ""]


def _summary(spark, reply):
    df = spark.createDataFrame([(reply,)], "r string")
    obj = replies.summary_object(F.col("r"))
    row = df.select(
        obj.isNotNull().alias("ok"),
        F.when(obj.isNotNull(), replies.about_company(obj)).otherwise(F.lit(NS)).alias("a"),
        F.when(obj.isNotNull(), replies.or_ns(replies.summary_list(replies.as_variant(obj, "$.responsibilities"))))
        .otherwise(F.array(F.lit(NS))).alias("r"),
    ).first()
    return row.ok, row.a, row.r


@pytest.mark.parametrize(
    "reply, expected",
    [
        ('{"about_company":" A ","responsibilities":["x"]}', (True, "A", ["x"])),
        ('```json\n{"about_company":" A ","responsibilities":["x"]}\n```', (True, "A", ["x"])),
        ('```JSON\n{"about_company":"A"}\n```', (True, "A", [NS])),
        ('```\n{"about_company":" A ","responsibilities":["x"]}\n```', (False, NS, [NS])),
        ("[1]", (False, NS, [NS])),
        ("", (False, NS, [NS])),
        ('{"about_company":null}', (True, NS, [NS])),
        ('{"about_company":5,"responsibilities":"a\\n\\n\\"b\\""}', (True, "5", ["a", "b"])),
        ('{"a":1} trailing', (False, NS, [NS])),
    ],
)
def test_parse_summary(spark, reply, expected):
    assert _summary(spark, reply) == expected


@pytest.mark.parametrize(
    "value, items",
    [
        ('[" a ", "", 2]', ["a", "2"]),
        ('["a", null, true]', ["a", "true"]),
        ('"[\\"a\\",\\"b\\"]"', ["a", "b"]),
        ('"a\\n\\n\\"b\\""', ["a", "b"]),
        ('"a, b"', ["a, b"]),
        ('"не указано"', []),
        ("null", []),
        ("7", ["7"]),
        ('"\\"\\""', []),
    ],
)
def test_summary_list(spark, value, items):
    df = spark.createDataFrame([(value,)], "v string")
    got = df.select(replies.summary_list(F.try_parse_json("v"))).first()[0]
    assert got == items


def test_rendered_text_rules(spark):
    doc = ('<div data-qa="d"><p>a&nbsp; <b>b</b></p><div>c<br>d &amp;lt; &#8212; &#x41;</div>'
           '<!-- <p>gone</p> --></div><div>out</div>')
    df = spark.createDataFrame([(doc,)], "h string")
    opening = html.attr_equals("div", "data-qa", "d")
    got = df.select(html.rendered_text(html.element_inner(html.without_noise("h"), "div", opening, True))).first()[0]
    assert got == "a  b\nc\nd &lt; — A"
