"""Token and text functions of the token count jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_tokens(value: Column | str, sep: str = ",") -> Column:
    """Split text at every ``sep`` the way the JVM's ``String.split`` does.

    Trailing empty tokens are dropped (``"a,b,,"`` gives ``a, b`` and ``",,,"``
    gives nothing); leading and inner empty tokens stay; an empty string gives
    one empty token.  Tokens are not trimmed or case-folded.  ``sep`` is a
    literal single character.
    """
    v = F.col(value) if isinstance(value, str) else value
    quoted = "\\Q" + sep + "\\E"
    # \z is the absolute end; $ would also match before a final newline.
    stripped = F.regexp_replace(v, "(" + quoted + ")+\\z", "")
    only_separators = (F.length(v) > 0) & (F.length(stripped) == 0)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(
        F.split(stripped, quoted, -1)
    )


def tokenize(df: DataFrame, value: str = "value", sep: str = ",", keep: list[str] | None = None) -> DataFrame:
    """One row per token: ``keep..., pos`` (1-based position in its message), ``word``."""
    carried = [F.col(c) for c in (keep if keep is not None else df.columns)]
    return df.select(*carried, F.posexplode(split_tokens(value, sep)).alias("pos", "word")).withColumn(
        "pos", (F.col("pos") + 1).cast("int")
    )


def lowercase(value: Column | str) -> Column:
    """Lower-case text by Unicode case mapping."""
    v = F.col(value) if isinstance(value, str) else value
    return F.lower(v)
