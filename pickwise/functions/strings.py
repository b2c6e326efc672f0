"""String expressions with the service's text semantics.

Python's ``str.strip()`` and ``\\s`` treat every Unicode white-space character
and the separators U+001C..U+001F as white space; Spark's ``trim`` removes
spaces only, so stripping is a regular expression over that class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python sees it: Java's Unicode \s plus U+001C-U+001F.
WS_CLASS = r"[\s\x1c-\x1f]"
_STRIP_RE = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"
_RUNS_RE = r"(?U)" + WS_CLASS + r"{2,}"
_INT_TEXT_RE = r"(?U)^" + WS_CLASS + r"*[+-]?[0-9]+" + WS_CLASS + r"*$"


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(col, _STRIP_RE, "")


def collapse_ws_runs(col: Column) -> Column:
    """Replace each run of two or more white-space characters by one space."""
    return F.regexp_replace(col, _RUNS_RE, " ")


def is_int_text(col: Column) -> Column:
    """True for text of optional white space, optional sign and ASCII digits."""
    return F.regexp_like(col, F.lit(_INT_TEXT_RE))


def int_from_text(col: Column) -> Column:
    """The 64-bit integer spelled by ``col``, or null (no ``1_000``, no ``3.7``)."""
    return F.when(is_int_text(col), ustrip(col).try_cast("bigint"))


def normalize_for_grams(col: Column) -> Column:
    """Text as the character n-gram analyzer sees it: lower-cased, runs collapsed."""
    return collapse_ws_runs(F.lower(col))


def with_gram_rows(df, text_col: str, min_n: int = 2, max_n: int = 5, out: str = "gram"):
    """One row per character n-gram occurrence of ``text_col`` (``min_n``..``max_n`` code points).

    Two generators (start position, then length) and a substring keep the
    work in generated code; nested array lambdas would be interpreted per gram.
    Overlapping and repeated grams give one row each; short text gives none.
    """
    n = F.length(F.col(text_col))
    starts = df.withColumn("_len", n).filter(F.col("_len") >= min_n).withColumn(
        "_i", F.explode(F.sequence(F.lit(1), F.col("_len") - min_n + 1)))
    spans = starts.withColumn("_k", F.explode(F.sequence(
        F.lit(min_n), F.least(F.lit(max_n), F.col("_len") - F.col("_i") + 1))))
    return spans.withColumn(out, F.col(text_col).substr(F.col("_i"), F.col("_k"))).drop("_len", "_i", "_k")
