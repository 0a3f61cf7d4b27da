"""Name matching and normalisation."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def fold_name(value: str | None) -> str | None:
    """Trim, lower-case by Unicode rules, drop accents (NFD marks), collapse inner spaces."""
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFD", value.strip().lower())
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACES.sub(" ", stripped.strip())


@F.pandas_udf(T.StringType())
def normalise_name(names: pd.Series) -> pd.Series:
    """Arrow-batched ``fold_name`` over a string column.

    Unicode decomposition has no native Spark function, so this is the one
    text step that runs in Python; it touches a single column and returns
    a single column, and everything around it stays in the JVM.
    """
    return names.map(fold_name, na_action="ignore")


def contains_lower(column: Column, text: str) -> Column:
    """Lower-cased column contains ``text``; NULL counts as no match."""
    return F.coalesce(F.lower(column).contains(F.lit(text)), F.lit(False))


def match_kind(name: Column, text: str) -> Column:
    """'exact', 'word' or 'substring' for a name known to contain ``text`` (lower-cased)."""
    n = F.lower(name)
    pattern = r"(^|[^\p{L}\p{N}])" + re.escape(text) + r"($|[^\p{L}\p{N}])"
    return (F.when(n == F.lit(text), F.lit("exact"))
            .when(n.rlike(pattern), F.lit("word"))
            .otherwise(F.lit("substring")))


def utc_date(instant: str) -> Column:
    """The UTC calendar date of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(instant)) / F.lit(86_400_000_000)).cast("int"))
