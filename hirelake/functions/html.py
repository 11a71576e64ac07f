"""Native HTML expressions: element selection and rendered text.

The captured pages are server-rendered markup.  Everything here is a Spark
expression (regular expressions plus array higher-order functions), so the
extraction runs in the JVM next to the data, with no Python worker.  Nested
elements of the same tag (a description ``div`` holding ``div``s) are matched by
counting opening and closing tags with ``aggregate``; a fixed regular
expression cannot balance them.

Text follows the browser's rendering closely enough for the stored fields:
scripts, styles and comments are dropped; entities are decoded; white-space
runs inside a line collapse to one space; block elements and ``br`` start new
lines; lines are stripped and empty ones dropped.
"""

from __future__ import annotations

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import NBSP, col, let, strip

# Comments, scripts and styles, each possibly unterminated at the end of the page.
NOISE = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<script\b[^>]*>.*?(?:</script\s*>|\z)"
    r"|<style\b[^>]*>.*?(?:</style\s*>|\z)"
)

# Elements that start and end a line in rendered text.
BLOCK_TAGS = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|"
    "form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|tbody|td|tfoot|th|thead|tr|ul"
)

# An attribute's '=' with its value if quoted: quotes delimit a value only directly after '='.
_VALUE = r"""=\s*+(?:"[^"]*+"|'[^']*+')?+"""
# The rest of a tag up to its end; a '>' inside a quoted value does not end it.
REST = rf"(?:[^>=]++|{_VALUE})*+>"
# The part of an opening tag before one of its attributes.
BEFORE = rf"(?:[^>=]|{_VALUE})*?"

# Named character references of HTML5 by name, the common ones first since a map is searched in order.
_NAMES = sorted((n for n in html5 if n.endswith(";")), key=lambda n: (n[:-1] not in name2codepoint, len(n), n))
NAMED = "\x02".join(f"{name[:-1]}\x01{html5[name]}" for name in _NAMES)

# The kinds of reference: a number, a name with its ';', and names that HTML accepts without one, the longest first.
NUMBER = "^&#([xX][0-9a-fA-F]+|[0-9]+);?"
NAME = "^&([a-zA-Z][a-zA-Z0-9]*);"
UNCLOSED = f"^&({'|'.join(sorted((n for n in html5 if not n.endswith(';')), key=lambda n: (-len(n), n)))})"

# Numbers 128 to 159 mean Windows-1252 characters.
_WINDOWS = {chr(i): bytes([i]).decode("cp1252", "ignore") or chr(i) for i in range(128, 160)}


def without_noise(html: str | Column) -> Column:
    """The page with comments, scripts and styles removed."""
    return F.regexp_replace(col(html), NOISE, "")


def _character(ref: Column) -> Column:
    """The character of a number 'NNN' or 'xHH'; U+FFFD where it names none, '' for control characters."""
    digits = F.when(F.lower(F.substring(ref, 1, 1)) == "x", F.conv(F.regexp_extract(ref, "0*([0-9a-fA-F]{1,8})$", 1), 16, 10)).otherwise(
        F.regexp_extract(ref, "0*([0-9]{1,10})$", 1))
    too_long = F.length(F.regexp_replace(ref, "^[xX]?0*", "")) > 8

    def of(n: Column) -> Column:
        invalid = too_long | (n == 0) | n.between(0xD800, 0xDFFF) | (n > 0x10FFFF)
        dropped = n.between(1, 8) | (n == 11) | n.between(14, 31) | (n == 127) | n.between(0xFDD0, 0xFDEF) | (n.bitwiseAND(F.lit(0xFFFE)) == 0xFFFE)
        char = F.decode(F.unhex(F.lpad(F.hex(n), 8, "0")), "UTF-32")
        return F.when(invalid, F.lit("\ufffd")).when(dropped, F.lit("")).otherwise(
            F.translate(char, "".join(_WINDOWS), "".join(_WINDOWS.values())))

    return let(digits.cast("long"), of)


def decode_entities(c: str | Column) -> Column:
    """Decode every character reference in one pass, as browsers do, so '&amp;lt;' gives '&lt;'."""
    named = F.str_to_map(F.lit(NAMED), F.lit("\x02"), F.lit("\x01"))

    def piece(p: Column) -> Column:
        number, name, start = (F.nullif(F.regexp_extract(p, pattern, 1), F.lit("")) for pattern in (NUMBER, NAME, UNCLOSED))
        return F.coalesce(
            F.concat(_character(number), F.regexp_replace(p, NUMBER, "")),
            F.concat(F.try_element_at(named, name), p.substr(F.length(name) + 3, F.length(p))),
            F.concat(F.try_element_at(named, start), p.substr(F.length(start) + 2, F.length(p))),
            p)

    return F.array_join(F.transform(F.split(col(c), "(?=&)"), piece), "")


def decoded(t: Column) -> Column:
    return let(t, lambda x: F.when(x.contains("&"), decode_entities(x)).otherwise(x))


def rendered_text(fragment: str | Column) -> Column:
    """Visible text of an HTML fragment, one line per block, each line stripped."""
    t = F.regexp_replace(col(fragment), r"[ \t\n\r\f]+", " ")
    t = F.regexp_replace(t, rf"(?i)</?(?:{BLOCK_TAGS})\b{REST}", "\n")
    t = F.regexp_replace(t, rf"<(?:/?[a-zA-Z]{REST}|[!?/][^>]*>)", "")
    t = F.regexp_replace(t, r"[ \t\r\f]+", " ")
    t = F.translate(decoded(t), NBSP, " ")
    lines = F.filter(F.transform(F.split(t, "\n"), lambda x: strip(x)), lambda x: x != F.lit(""))
    return F.array_join(lines, "\n")




# ---------------------------------------------------------------- selectors


def attr_equals(tag: str, attr: str, value: str) -> str:
    """Regex of an opening tag whose attribute equals value exactly, in any attribute order."""
    v = value.replace(".", r"\.")
    return rf"<(?i:{tag})\b{BEFORE}\s(?i:{attr})\s*=\s*(?:\"{v}\"|'{v}'|{v}(?=[\s>])){REST}"


def has_attribute(attr: str) -> str:
    """Regex of the beginning of any opening tag that has the attribute."""
    return rf"<[a-zA-Z][a-zA-Z0-9]*\b{BEFORE}\s(?i:{attr})\s*="


def has_class(tag: str, name: str) -> str:
    """Regex of an opening tag whose class list contains name."""
    n = name.replace(".", r"\.")
    return rf"<(?i:{tag})\b{BEFORE}\s(?i:class)\s*=\s*(?:\"(?:[^\"]*\s)?{n}(?:\s[^\"]*)?\"|'(?:[^']*\s)?{n}(?:\s[^']*)?'|{n}(?=[\s>])){REST}"


def has_element(doc: str | Column, opening: str) -> Column:
    return col(doc).rlike(opening)


def _up_to_close(rest: Column, tag: Column) -> Column:
    """The text after an opening tag up to its own closing tag, or to the end when there is none.

    The text is cut before every opening or closing tag of that name, and
    ``aggregate`` tracks the depth until it returns to zero.
    """
    closing = F.concat(F.lit("(?i)^</"), tag, F.lit(r"\b"))
    opening = F.concat(F.lit("(?i)^<"), tag, F.lit(r"\b"))
    start = F.struct(F.lit(1).alias("d"), F.lit(0).alias("i"), F.lit(0).alias("stop"))

    def step(acc: Column, piece: Column) -> Column:
        i = acc["i"] + 1
        closes = F.regexp_like(piece, closing)
        d = F.when(acc["stop"] > 0, acc["d"]).when(closes, acc["d"] - 1).when(F.regexp_like(piece, opening), acc["d"] + 1).otherwise(acc["d"])
        stop = F.when(acc["stop"] > 0, acc["stop"]).when(closes & (d == 0), i).otherwise(F.lit(0))
        return F.struct(d.alias("d"), i.alias("i"), stop.alias("stop"))

    def balanced(pieces: Column) -> Column:
        stop = F.aggregate(pieces, start, step, lambda acc: acc["stop"])
        keep = F.when(stop > 0, stop - 1).otherwise(F.size(pieces))
        return F.array_join(F.slice(pieces, 1, keep), "")

    return let(F.split(rest, F.concat(F.lit("(?i)(?=</?"), tag, F.lit(r"\b)"))), balanced)


def element_inner(doc: str | Column, tag: str, opening: str, nests: bool) -> Column:
    """Inner HTML of the first element (document order) whose opening tag matches.

    For tags that can nest inside themselves, the matching close tag is found by
    counting.  '' when there is no such element.
    """
    doc = col(doc)
    lazy = F.regexp_extract(doc, rf"(?s){opening}(.*?)</(?i:{tag})\s*>", 1)
    if not nests:
        return lazy

    def choose(short: Column) -> Column:
        # The shortest match is right unless it holds another opening tag of the same name.
        rest = F.regexp_extract(doc, rf"(?s){opening}(.*)", 1)
        return F.when(short.rlike(rf"<(?i:{tag})\b"), _up_to_close(rest, F.lit(tag))).otherwise(short)

    return let(lazy, choose)


def marked_elements(doc: str | Column, mark: str, openings: list[str]) -> Column:
    """Every element whose opening tag matches one of the patterns, in document order, from one scan of the page.

    The scan looks for ``mark`` only, a pattern that all these tags begin with.

    An array of ``opening`` (the element's text from its opening tag to the next
    such tag) and ``inner`` (its inner HTML).  Elements may hold others of the same
    name, matching ones included.
    """
    any_opening = "|".join(f"(?:{o})" for o in openings)
    tag_of = rf"^<([a-zA-Z][a-zA-Z0-9]*)\b{REST}"
    # An element that ends within its piece and holds no other of its name, as most do.
    simple = rf"{tag_of}((?:[^<]++|<(?!/?(?i:\1)\b))*+)</(?i:\1)\s*>"

    def elements(pieces: Column) -> Column:
        def element(piece: Column, i: Column) -> Column:
            rest = F.regexp_replace(F.array_join(F.slice(pieces, i + 1, F.size(pieces)), ""), tag_of, "")
            inner = F.when(piece.rlike(simple), F.regexp_extract(piece, simple, 2)).otherwise(
                _up_to_close(rest, F.regexp_extract(piece, tag_of, 1)))
            # The text before the first element is none.
            return F.when(piece.rlike(f"^(?:{any_opening})"), F.struct(piece.alias("opening"), inner.alias("inner")))

        return F.array_compact(F.transform(pieces, element))

    return let(F.split(col(doc), f"(?={mark})"), elements)


def first_inner(elements: str | Column, opening: str) -> Column:
    """Inner HTML of the first of ``marked_elements`` whose opening tag matches; NULL without one."""
    return F.get(F.filter(col(elements), lambda e: e["opening"].rlike(f"^{opening}")), F.lit(0))["inner"]


def opening_tags(doc: str | Column, tag: str) -> Column:
    """Every opening tag of the given name, in document order."""
    return F.regexp_extract_all(col(doc), F.lit(rf"<(?i:{tag})\b{REST}"), 0)


def attribute(tag_text: Column, attr: str) -> Column:
    """Raw value of an attribute in one opening tag; NULL when absent."""
    dq = rf"\s(?i:{attr})\s*=\s*\"([^\"]*)\""
    sq = rf"\s(?i:{attr})\s*=\s*'([^']*)'"
    bare = rf"\s(?i:{attr})\s*=\s*([^\s\"'>]+)"
    return F.when(tag_text.rlike(dq), F.regexp_extract(tag_text, dq, 1)).when(
        tag_text.rlike(sq), F.regexp_extract(tag_text, sq, 1)
    ).when(tag_text.rlike(bare), F.regexp_extract(tag_text, bare, 1))
