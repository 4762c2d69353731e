"""Column expressions shared by several jobs.

All of them are built from Spark's built-in functions, so they run inside
whole-stage code generation; the one exception is Unicode normalisation,
which Spark lacks and which runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Modulus of the integer hash family: the Mersenne prime 2^31 - 1.
HASH_PRIME = 2147483647


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_text(c: str | Column, text: str) -> Column:
    """True where the string contains ``text`` at any position (no parsing)."""
    return _col(c).contains(F.lit(text))


def is_one_json_object(line: str | Column) -> Column:
    """True where a line of text is exactly one JSON object.

    A JSON reader stops at the end of the first value.  The line is therefore
    read inside an array and inside an object: no text after the value closes both.
    """
    c = _col(line)
    values = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>")
    value = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "v string")["v"]
    return F.coalesce((F.size(values) == 1) & value.startswith("{") & c.rlike(r"^\s*\{"), F.lit(False))


def review_year(date: str | Column) -> Column:
    """Calendar year of a review date, or null for an unknown spelling or an
    impossible date; independent of the session time zone."""
    return F.year(_review_wall_clock(date))


def md5_prefix_int(c: str | Column) -> Column:
    """Integer value of the first eight hex digits of MD5 over the UTF-8 bytes.

    Always in [0, 2^32), so products with values below 2^31 stay below 2^63.
    """
    return F.conv(F.substring(F.md5(_col(c)), 1, 8), 16, 10).cast("bigint")


def _make_city_key_udf():
    """Build the pandas UDF as a closure, so it is shipped to Python workers
    by value and runs even where this package is not installed."""
    import unicodedata as ud

    def city_keys(s: pd.Series) -> pd.Series:
        return s.map(lambda v: ud.normalize("NFC", v).strip().lower() if isinstance(v, str) else None)

    return F.pandas_udf(city_keys, T.StringType())


_city_key_udf = _make_city_key_udf()


def city_key(city: str | Column) -> Column:
    """A spelling-insensitive city key: Unicode NFC, trimmed, lower-cased.

    Spark has no Unicode normalisation, so this runs as an Arrow-batched
    pandas UDF; jobs apply it to the distinct city values of the directory,
    not to every row.
    """
    return _city_key_udf(_col(city))


def _make_composed_udf():
    import unicodedata as ud

    def composed_texts(s: pd.Series) -> pd.Series:
        return s.map(lambda v: ud.normalize("NFC", v) if isinstance(v, str) else None)

    return F.pandas_udf(composed_texts, T.StringType())


_composed_udf = _make_composed_udf()


def composed(text: str | Column) -> Column:
    """A text in Unicode NFC.  ASCII texts are so already and stay in the JVM."""
    c = _col(text)
    is_ascii = F.octet_length(c) == F.length(c)
    return F.when(is_ascii, c).otherwise(_composed_udf(F.when(~is_ascii, c)))


def trimmed(text: str | Column) -> Column:
    """A text without Unicode white space at its ends."""
    return F.regexp_replace(F.regexp_replace(_col(text), r"(?U)^\s+", ""), r"(?U)\s+\z", "")


def list_parts(text: str | Column) -> Column:
    """The parts of a comma-separated list, trimmed and sorted, each once; empty ones are dropped."""
    parts = F.transform(F.split(_col(text), ",", -1), trimmed)
    return F.array_sort(F.array_distinct(F.filter(parts, lambda p: p != "")))


# Review date spellings as regular expressions with their (year, month,
# day, hour, minute, second) groups; 0 means the part is absent.
_DATE_SHAPES = (
    (r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):([0-5]\d)\z", (1, 2, 3, 4, 5, 6)),
    (r"^(\d{4})-(\d{2})-(\d{2})\z", (1, 2, 3, 0, 0, 0)),
    (r"^(\d{2})/(\d{2})/(\d{4})\z", (3, 2, 1, 0, 0, 0)),
)


def _date_parts(d: Column, pattern: str, groups) -> list[Column]:
    return [F.regexp_extract(d, pattern, g).cast("int") if g else F.lit(0) for g in groups]


def _review_wall_clock(date: str | Column) -> Column:
    """The date's wall-clock time as TIMESTAMP_NTZ (no zone), or null."""
    d = _col(date)
    out = None
    for pattern, groups in _DATE_SHAPES:
        y, mo, dd, h, mi, sec = _date_parts(d, pattern, groups)
        value = F.try_make_timestamp_ntz(y, mo, dd, h, mi, sec.cast("decimal(16,6)"))
        out = F.when(d.rlike(pattern), value) if out is None else out.when(d.rlike(pattern), value)
    return out


def review_instant_utc(date: str | Column) -> Column:
    """A review date as an instant, reading its wall-clock time as UTC.

    Independent of the session time zone: the parts are taken apart with
    regular expressions and assembled with ``try_make_timestamp(..., 'UTC')``;
    an unknown spelling or an impossible date gives null.
    """
    d = _col(date)
    utc = F.lit("UTC")
    out = None
    for pattern, groups in _DATE_SHAPES:
        y, mo, dd, h, mi, sec = _date_parts(d, pattern, groups)
        value = F.try_make_timestamp(y, mo, dd, h, mi, sec.cast("decimal(16,6)"), utc)
        out = F.when(d.rlike(pattern), value) if out is None else out.when(d.rlike(pattern), value)
    return out
