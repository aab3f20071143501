"""Projection and cleansing operators for text extracts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import columns as C


def conform(df: DataFrame, mapping: Mapping[str, tuple[str, str | None]]) -> DataFrame:
    """Select, rename and cast: ``{new_name: (source_column, type_or_None)}``.

    Casts are ``try_cast``: text that does not parse becomes null instead of failing.
    """
    cols = []
    for new, (source, dtype) in mapping.items():
        c = F.col(f"`{source}`")
        cols.append((c.try_cast(dtype) if dtype else c).alias(new))
    return df.select(*cols)


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any of ``cols`` (all columns by default)."""
    return df.dropna(how="any", subset=list(cols) if cols is not None else None)


def fill_numeric(df: DataFrame, value: int = 0) -> DataFrame:
    """Fill nulls of numeric columns; string and boolean columns keep their nulls."""
    return df.fillna(value)


def default_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Null or exactly ``NULL`` becomes a per-column default."""
    return df.withColumns({c: C.default_missing(c, d) for c, d in defaults.items()})


def replace_token(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    """Replace every ``NULL`` substring per column; SQL null stays null."""
    return df.withColumns({c: C.replace_token(c, r) for c, r in replacements.items()})


def require_keys(df: DataFrame, tokens: Mapping[str, str | None]) -> DataFrame:
    """Keep rows whose keys are non-null and differ from a per-column, case-sensitive token."""
    cond = F.lit(True)
    for c, token in tokens.items():
        ok = F.col(c).isNotNull()
        if token is not None:
            ok = ok & (F.col(c) != F.lit(token))
        cond = cond & ok
    return df.filter(cond)
