"""Text helpers that need Python's Unicode tables, as Arrow-batched pandas UDFs.

Spark has no Unicode normalisation or full case folding built in, so these
run in Python, but on whole Arrow batches per task: the work stays
distributed and only one column crosses to Python.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_name(name: str | None) -> str | None:
    """NFC, then outer white space removed, then full Unicode case folding."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().casefold()


@F.pandas_udf(StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """Column version of :func:`fold_name`."""
    return names.map(fold_name, na_action="ignore")
