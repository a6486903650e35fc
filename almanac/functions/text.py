"""Text helpers: slugs for file-safe names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfd(s: pd.Series) -> pd.Series:
    """Unicode canonical decomposition (NFD), vectorised over an Arrow batch."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFD", v))


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC), vectorised over an Arrow batch."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def slug(c: str | Column) -> Column:
    """NFD, then drop every non-spacing mark and turn each space character into ``_``.

    Letter case and every other character, tabs and line breaks included, are kept, so applying it twice
    changes nothing. Only the decomposition runs in Python; the rest are
    built-in regular expressions.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(nfd(col), r"\p{Mn}", ""), r"\p{Zs}", "_")
