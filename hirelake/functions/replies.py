"""Model reply expressions: envelope text, fenced JSON summaries and list coercion.

Replies vary in type (a list may arrive as an array, a JSON string, a
multi-line string or a scalar), so they are parsed into ``VARIANT`` values and
inspected with ``schema_of_variant``; a fixed ``from_json`` schema would turn
a string where an array was expected into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import NS
from .text import WS_CLASS, col, strip

TEXT_PATH = "$.candidates[0].content.parts[0].text"

# A leading ```json fence (any case) ending its line, and a closing fence that ends the text.
FENCE = rf"(?iU)^{WS_CLASS}*```json{WS_CLASS}*\n|\n{WS_CLASS}*```{WS_CLASS}*$"


def kind(v: Column) -> Column:
    """Upper-case variant type name: OBJECT, ARRAY, STRING, NULL, BIGINT, ..."""
    return F.upper(F.regexp_extract(F.schema_of_variant(v), r"^([A-Za-z_]+)", 1))


def is_null_value(v: Column) -> Column:
    """TRUE for a missing value or a JSON null."""
    return v.isNull() | F.is_variant_null(v)


def as_variant(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def variant_text(v: Column) -> Column:
    """A string value as is; any other non-null value as its JSON text."""
    return F.when(kind(v) == "STRING", F.variant_get(v, "$", "string")).otherwise(F.to_json(v))


# A value no model reply contains: a string holding U+0000, which JSON text must escape.
_END = '"\\u0000end"'


def parse_json(text: str | Column) -> Column:
    """Variant of a JSON text (after stripping), NULL when the text is not exactly one JSON value.

    Spark's parser stops after the first complete value and ignores what
    follows, so the text is parsed as ``[text,END]``: it is one whole value
    exactly when that gives a two-element array ending in the END marker.
    """
    t = strip(col(text))
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit("," + _END + "]")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = (F.size(items) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit("\u0000end"))
    return F.when(F.coalesce(whole, F.lit(False)), F.try_variant_get(wrapped, "$[0]", "variant"))


def envelope_text(body: str | Column) -> Column:
    """Text at candidates[0].content.parts[0].text of a response body; '' otherwise.

    The text must be a JSON string; a missing path, a non-string value or a body
    that is not JSON all give ''.  The text is returned exactly.
    """
    v = as_variant(parse_json(body), TEXT_PATH)
    return F.coalesce(F.when(kind(v) == "STRING", F.variant_get(v, "$", "string")), F.lit(""))


def unfence(reply: str | Column) -> Column:
    """Reply text without a leading ```json fence and a closing fence, stripped."""
    return strip(F.regexp_replace(col(reply), FENCE, ""))


def summary_object(reply: str | Column) -> Column:
    """The reply as a JSON-object variant, NULL when it is not an object."""
    v = parse_json(unfence(reply))
    return F.when(kind(v) == "OBJECT", v)


def _items_of_array(arr: Column) -> Column:
    items = F.try_variant_get(arr, "$", "array<variant>")
    texts = F.transform(items, lambda x: F.when(~is_null_value(x), strip(variant_text(x))))
    return F.filter(texts, lambda x: x.isNotNull() & (x != F.lit("")))


def summary_list(v: Column) -> Column:
    """Coerce a summary list value of any JSON type to array<string>.

    The first case that applies: an array gives its items (strings as is,
    others as JSON text, nulls dropped, stripped, empties dropped); a blank
    string or NS (any case) gives []; a string holding a JSON array is read as
    that array; a string with newlines is split, each piece stripped of white
    space and then of '"', empties dropped; another string is one item without
    its outer '"', none if empty; null or missing gives []; a number, boolean or
    object gives its JSON text.
    """
    k = kind(v)
    s = strip(F.variant_get(v, "$", "string"))
    inner = parse_json(s)
    lines = F.filter(
        F.transform(F.split(s, "\n"), lambda x: F.btrim(strip(x), F.lit('"'))), lambda x: x != F.lit("")
    )
    single = F.btrim(s, F.lit('"'))
    empty = F.array().cast("array<string>")
    as_string = (
        F.when((s == F.lit("")) | (F.lower(s) == F.lit(NS.lower())), empty)
        .when(kind(inner) == "ARRAY", _items_of_array(inner))
        .when(s.contains("\n"), lines)
        .when(single == F.lit(""), empty)
        .otherwise(F.array(single))
    )
    return (
        F.when(is_null_value(v), empty)
        .when(k == "ARRAY", _items_of_array(v))
        .when(k == "STRING", as_string)
        .otherwise(F.array(strip(F.to_json(v))))
    )


def about_company(obj: Column) -> Column:
    """The company line: a string stripped, other values as JSON text, NS when missing or null."""
    v = as_variant(obj, "$.about_company")
    return F.when(is_null_value(v), F.lit(NS)).otherwise(strip(variant_text(v)))


def or_ns(items: Column) -> Column:
    return F.when(F.size(items) > 0, items).otherwise(F.array(F.lit(NS)))
