"""Text normalisation for comparing titles."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_title(text: str | None) -> str | None:
    """NFC, full Unicode case folding, trimmed, inner white space runs as one blank."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).casefold().split())


@F.pandas_udf(T.StringType())
def folded_title(titles: pd.Series) -> pd.Series:
    """Vectorised :func:`fold_title` (Spark has no built-in NFC or case folding)."""
    return titles.map(fold_title, na_action="ignore")
