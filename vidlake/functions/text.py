"""Counts given as text, and HTML character references in titles."""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optionally signed run of digits; surrounding spaces are trimmed first.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_count(text: Column, absent_as_zero: bool = False) -> Column:
    """Integer text to BIGINT; NULL for empty, junk, fractions or overflow.

    With ``absent_as_zero`` a missing field (NULL) gives 0, as the API omits
    hidden counts.
    """
    trimmed = F.trim(text)
    value = F.when(trimmed.rlike(INTEGER_TEXT), trimmed.try_cast("bigint"))
    if absent_as_zero:
        return F.when(text.isNull(), F.lit(0).cast("bigint")).otherwise(value)
    return value


def _entity_decoder():
    """Build the batch decoder as a closure over the standard library only.

    A closure is shipped to Python workers by value, so workers need not
    have this package installed.
    """
    unescape = html.unescape

    def decode(values: pd.Series) -> pd.Series:
        out = values.copy()
        mask = values.notna() & values.str.contains("&", regex=False)
        out[mask] = values[mask].map(unescape)
        return out

    return decode


# Decode HTML character references once, as an HTML5 parser does: named,
# decimal and hex references, including the legacy names allowed without a
# semicolon; unknown names stay as they are. Spark has no built-in for this,
# so it is the one Arrow-batched Python helper.
decode_entities = F.pandas_udf(_entity_decoder(), T.StringType())
