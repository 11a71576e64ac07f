"""Column rules that normalise the raw posting fields.

All are native expressions (no Python UDF), so they stay inside whole-stage
code generation and run where the data is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import NS
from .text import NBSP, WS, WS_CLASS, capitalize, col, let, strip

SCHEDULE_LABEL = "График:"
FORMAT_LABEL = "Формат работы:"
HOURS_LABEL = "рабочие часы"
CITY_MARKER = " в "

# Currency symbols in priority order, with the words that also select them.
CURRENCIES = [("₸", []), ("₽", []), ("$", ["usd"]), ("€", ["eur"])]

# Regex pieces for the salary cascade.  An amount is a run of digits or white
# space; Python's \d and \s are Unicode-aware, hence (?U) and the class below.
_AMT = r"([\p{Nd}\s\x1c-\x1f]+)"
_SYM = r"(?:₸|₽|\$|€)"
_S = r"[\s\x1c-\x1f]"
SALARY_PATTERNS = [
    rf"(?U)от{_S}+{_AMT}{_S}*{_SYM}?{_S}*до{_S}+{_AMT}{_S}*{_SYM}?",
    rf"(?U)до{_S}+{_AMT}{_S}*{_SYM}?",
    rf"(?U)от{_S}+{_AMT}{_S}*{_SYM}?",
    rf"(?U){_AMT}{_S}*(₸|₽|\$|€)",
    rf"(?U){_AMT}",
]


def _ns() -> Column:
    return F.lit(NS)


# ---------------------------------------------------------------- city


def city_text(c: str | Column) -> Column:
    """City from a publication line: the piece after the last ' в ', capitalised.

    NS when the line is NULL, empty or has no ' в '.  Trailing dots, commas and
    white space are dropped.  The inflected form is kept; see normalize_cities.
    """
    c = col(c)
    piece = strip(F.element_at(F.split(c, CITY_MARKER), -1))
    piece = F.regexp_replace(piece, rf"(?U)[.,\s\x1c-\x1f]+$", "")
    return F.when(c.isNull() | ~c.contains(CITY_MARKER), _ns()).otherwise(capitalize(piece))


def city_key(c: str | Column) -> Column:
    """Join key for the city lookup: lower-cased (Unicode) text."""
    return F.lower(col(c))


# ---------------------------------------------------------------- salary


def salary_text(c: str | Column) -> Column:
    """Lower-cased salary text with no-break spaces as spaces, stripped."""
    return strip(F.translate(F.lower(col(c)), NBSP, " "))


def salary_missing(c: str | Column) -> Column:
    c = col(c)
    return c.isNull() | (c == F.lit("")) | F.lower(c).contains(NS.lower())


def salary_currency(c: str | Column) -> Column:
    """Currency symbol by fixed priority, wherever it stands; '' if none; NULL if missing."""

    def pick(t: Column) -> Column:
        expr = F.lit("")
        for symbol, words in reversed(CURRENCIES):
            test = t.contains(symbol)
            for w in words:
                test = test | t.contains(w)
            expr = F.when(test, F.lit(symbol)).otherwise(expr)
        return expr

    return F.when(salary_missing(c), F.lit(None).cast("string")).otherwise(let(salary_text(c), pick))


def _digits(amount: Column) -> Column:
    """Amount text with all white space removed, as a decimal; NULL without digits."""
    bare = F.regexp_replace(amount, rf"(?U){WS_CLASS}", "")
    return F.when(bare.rlike(r"^[0-9]+$"), bare.try_cast("decimal(18,0)"))


def salary_parts(c: str | Column) -> Column:
    """struct<salary_range, salary_min, salary_max> by the five-pattern cascade.

    The first pattern that occurs anywhere wins.  Amounts in the range text drop
    only U+0020, so U+202F inside an amount and a trailing space without a
    currency are kept; the numeric bounds drop all white space.
    """
    raw = col(c)
    p1, p2, p3, p4, p5 = SALARY_PATTERNS
    null_dec = F.lit(None).cast("decimal(18,0)")

    def sp(x: Column) -> Column:
        return F.replace(x, F.lit(" "), F.lit(""))

    def out(rng: Column, lo: Column, hi: Column) -> Column:
        return F.struct(rng.alias("salary_range"), lo.alias("salary_min"), hi.alias("salary_max"))

    def amounts(x: Column, cur: Column) -> Column:
        def grp(p: str, i: int) -> Column:
            return F.regexp_extract(x, p, i)

        def one(a: Column, text: Column) -> Column:
            return out(F.concat(sp(a), text), _digits(a), _digits(a))

        return (
            F.when(x.rlike(p1), let(F.struct(grp(p1, 1).alias("a"), grp(p1, 2).alias("b")), lambda m: out(
                F.concat(sp(m["a"]), F.lit("-"), sp(m["b"]), F.lit(" "), cur), _digits(m["a"]), _digits(m["b"]))))
            .when(x.rlike(p2), let(grp(p2, 1), lambda b: out(F.concat(F.lit("до "), sp(b), F.lit(" "), cur), null_dec, _digits(b))))
            .when(x.rlike(p3), let(grp(p3, 1), lambda a: out(F.concat(F.lit("от "), sp(a), F.lit(" "), cur), _digits(a), null_dec)))
            .when(x.rlike(p4), let(F.struct(grp(p4, 1).alias("a"), grp(p4, 2).alias("s")), lambda m: one(m["a"], F.concat(F.lit(" "), m["s"]))))
            .when(x.rlike(p5), let(grp(p5, 1), lambda a: one(a, F.concat(F.lit(" "), cur))))
            .otherwise(out(F.lit(NS), null_dec, null_dec))
        )

    parsed = let(F.struct(salary_text(raw).alias("t"), salary_currency(raw).alias("cur")), lambda v: amounts(v["t"], v["cur"]))
    return F.when(salary_missing(raw), out(_ns(), null_dec, null_dec)).otherwise(parsed)


def salary_range(c: str | Column) -> Column:
    return salary_parts(c).getField("salary_range")


# ---------------------------------------------------------------- labels


def schedule_clean(c: str | Column) -> Column:
    """Text between the first 'График:' and the next one (or the end), stripped.

    Without the label: NS if the text contains NS, else NULL.
    """
    c = col(c)
    after = strip(F.get(F.split(c, SCHEDULE_LABEL, -1), 1))
    return F.when(c.contains(SCHEDULE_LABEL), after).when(c.contains(NS), _ns())


def hours_clean(c: str | Column) -> Column:
    """Drop the shortest first-line prefix ending in 'рабочие часы' (any case), ':' and spaces."""
    c = col(c)
    s = strip(c)
    # (?i)(?u): Unicode case folding; (?d): only \n ends a line, as in Python.
    rest = F.regexp_replace(s, rf"(?iudU)^.*?{HOURS_LABEL}[:：]?{_S}*", "")
    return F.when(c.isNull() | (c == F.lit("")) | (rest == F.lit("")), _ns()).otherwise(rest)


def format_clean(c: str | Column) -> Column:
    """Remove every 'Формат работы:', strip and capitalise; NS for NULL or empty."""
    c = col(c)
    rest = strip(F.replace(c, F.lit(FORMAT_LABEL), F.lit("")))
    return F.when(c.isNull() | (rest == F.lit("")), _ns()).otherwise(capitalize(rest))


def skills_clean(c: str | Column) -> Column:
    """Split on ',', strip the pieces, drop empty ones and join with ', '; NS if none.

    Order, case and duplicates are kept.
    """
    c = col(c)
    pieces = F.filter(F.transform(F.split(c, ",", -1), lambda x: strip(x)), lambda x: x != F.lit(""))
    joined = F.array_join(pieces, ", ")
    return F.when(c.isNull() | (c == F.lit("")) | (c == F.lit(NS)), _ns()).when(
        F.size(pieces) == 0, _ns()
    ).otherwise(joined)


__all__ = [
    "WS",
    "city_text",
    "city_key",
    "salary_currency",
    "salary_parts",
    "salary_range",
    "schedule_clean",
    "hours_clean",
    "format_clean",
    "skills_clean",
]
