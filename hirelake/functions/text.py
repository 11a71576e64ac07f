"""Text expressions with the exact white-space and case rules the posting data needs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character for which Python's str.isspace() is true: these are what
# "strip" removes.  Spark's trim only removes U+0020.
WS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A regex class for the same set: Java's (?U)\s misses U+001C..U+001F.
WS_CLASS = r"[\s\x1c-\x1f]"

NBSP = "\u00a0"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``body`` on ``value`` bound once, like a SQL LET.

    Writing an expression several times inside another copies its whole tree;
    binding it to a lambda variable keeps one copy, so planning stays fast.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


_MEMO: dict[tuple, object] = {}


def memo(key: tuple, build):
    """Build a large expression once per Spark context and reuse it.

    Expressions are immutable descriptions, so sharing one between DataFrames is
    safe; rebuilding big ones costs thousands of calls into the JVM.
    """
    from pyspark import SparkContext

    full = (id(SparkContext._active_spark_context),) + key
    if full not in _MEMO:
        _MEMO[full] = build()
    return _MEMO[full]


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (Python's str.strip())."""
    return F.btrim(col(c), F.lit(WS))




def clean_text(c: str | Column) -> Column:
    """No-break space to space, then strip; NULL gives ''."""
    return F.coalesce(strip(F.translate(col(c), NBSP, " ")), F.lit(""))


def capitalize(c: str | Column) -> Column:
    """First character upper case, all others lower case (Python's str.capitalize())."""
    return let(col(c), lambda x: F.concat(F.upper(F.substring(x, 1, 1)), F.lower(x.substr(F.lit(2), F.length(x)))))

