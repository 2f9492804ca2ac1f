"""Text cleaning expressions: white space, lines and lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (Python's str.strip removes more than blanks; so do we).
_WS = r"(?U)\s"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, rf"^{_WS}+|{_WS}+$", "")


def null_if_empty(c: Column) -> Column:
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def first_line(c: Column) -> Column:
    """Text before the first newline, trimmed."""
    return strip_ws(F.substring_index(c, "\n", 1))


def collapse_ws_if_multiline(c: Column) -> Column:
    """Text holding a newline gets each white-space run replaced by one blank, then trimmed."""
    return F.when(F.instr(c, "\n") > 0, strip_ws(F.regexp_replace(c, rf"{_WS}+", " "))).otherwise(c)


def clean_lines(c: Column) -> Column:
    """Split on newlines, trim each line and drop blank ones; joined again with newlines."""
    lines = F.transform(F.split(F.coalesce(c, F.lit("")), "\n"), strip_ws)
    return F.array_join(F.filter(lines, lambda x: x != F.lit("")), "\n")


def truncate(c: Column, n: int) -> Column:
    return F.substring(c, 1, n)


def split_list(c: Column) -> Column:
    """'a, b,,c' -> ['a', 'b', 'c']: comma list, items trimmed, blanks dropped."""
    return F.filter(F.transform(F.split(c, ","), strip_ws), lambda x: x != F.lit(""))


def strip_fences(c: Column) -> Column:
    """Remove a leading three-backtick line, trailing backticks and a leading 'json'."""
    s = strip_ws(c)
    s = F.regexp_replace(s, r"^```[^\n]*\n?", "")
    s = F.regexp_replace(s, r"`+$", "")
    s = strip_ws(s)
    s = F.regexp_replace(s, r"^json", "")
    return strip_ws(s)


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Spark inlines a Column object wherever it is used; inside higher-order functions an
    expensive expression referenced twice is computed twice (per element). Binding it through
    a one-element ``transform`` computes it exactly once.
    """
    return F.get(F.transform(F.array(value), body), 0)


def built_once(builder):
    """Cache a zero-argument builder of Column expressions per running SparkContext.

    Large expression trees (page parsing) take thousands of calls into the JVM to build;
    the expressions only name columns, so one build serves every DataFrame of the context.
    """
    cache: dict[int, object] = {}

    def get():
        from pyspark import SparkContext

        sc = SparkContext._active_spark_context
        key = id(sc._jsc) if sc is not None else 0
        if key not in cache:
            cache.clear()
            cache[key] = builder()
        return cache[key]

    get.__name__ = builder.__name__
    get.__doc__ = builder.__doc__
    return get
