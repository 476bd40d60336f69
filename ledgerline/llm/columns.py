"""Column names that clash with none of the input's."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
