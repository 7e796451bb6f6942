"""Text expressions: a comparison key for city spellings and display formats."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stellate.functions.numeric import floor_div


# All characters that Unicode counts as white space.
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


@F.pandas_udf(T.StringType())
def _nfc(values: pd.Series) -> pd.Series:
    # Spark has no Unicode normalization function; this is a vectorised helper
    # applied to distinct spellings only.
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def city_key(city: Column | str) -> Column:
    """NFC-normalised and lower-cased city text without outer white space."""
    c = F.col(city) if isinstance(city, str) else city
    return F.lower(F.btrim(_nfc(c), F.lit(WHITE_SPACE)))


def display_pct(fraction: Column | str) -> Column:
    """A 0-1 fraction as percent text with two decimals, such as ``33.91%``."""
    f = F.col(fraction) if isinstance(fraction, str) else fraction
    return F.when(f.isNotNull(), F.concat(F.call_function("format_number", f * 100, F.lit("0.00")), F.lit("%")))


def display_avg(sum_tenths: Column | str, n: Column | str) -> Column:
    """(sum / n) rounded half up to one decimal, thousands grouped: ``1,234.6``.

    The sum is given in integer tenths, so the rounding is exact.
    """
    s = (F.col(sum_tenths) if isinstance(sum_tenths, str) else sum_tenths).cast("long")
    n = (F.col(n) if isinstance(n, str) else n).cast("long")
    rounded = F.when(n > 0, floor_div(s * 2 + n, n * 2) / 10.0)
    return F.when(rounded.isNotNull(), F.call_function("format_number", rounded, F.lit("#,##0.0")))
