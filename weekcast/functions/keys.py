"""Series keys built from several columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_key(cols: Sequence[str], null_text: str = "nan") -> Column:
    """Join key parts with '_', writing a null part as null_text."""
    return F.concat_ws("_", *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in cols])


def strict_key(cols: Sequence[str]) -> Column:
    """Join key parts with '_'; null if any part is null."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit("_"))
        parts.append(F.col(c).cast("string"))
    return F.concat(*parts)
