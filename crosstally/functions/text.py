"""String conversion and normalization for keys and other values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

# Every code point with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's plain ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast a value to a string, preferring plain decimal notation so numeric keys match their string equivalents.

    A plain cast would turn the double 12345678901 into ``1.2345678901E10``. NaN becomes null.
    """
    if not is_floating(data_type):
        return value.cast("string")
    integral = value.try_cast("decimal(38,0)")
    fractional = value.try_cast("decimal(38,20)")
    return (
        F.when(integral.cast(data_type) == value, integral.cast("string"))
        .when(
            fractional.cast(data_type) == value,
            F.rtrim(fractional.cast("string"), F.lit("0")),
        )
        .when(~F.isnan(value), value.cast("string"))
    )


def normalize_key(key: Column) -> Column:
    """Uppercase a key and strip what spreadsheets may alter: a trailing ``.0``, punctuation and leading zeros."""
    alphanumeric = F.regexp_replace(key, r"\.0\z|[^A-Za-z0-9]", "")
    return F.ltrim(F.upper(alphanumeric), F.lit("0"))


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)
