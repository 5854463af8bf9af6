"""Top-1 per key without a window over the key's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: list[str], prefer_present: bool = True) -> DataFrame:
    """The row with the greatest ``order`` values for every ``key``.

    With ``prefer_present`` a row whose first order column is set beats one
    where it is NULL (for example dated rows beat undated ones).  Computed as
    the ``max`` of a struct (order columns first, then the row), an aggregate
    Spark combines on the map side, so a key with a large share of the rows
    is never sorted in one task.
    """
    rest = [c for c in df.columns if c not in key]
    head = [F.col(order[0]).isNotNull().alias("_present")] if prefer_present else []
    best = F.max(F.struct(*head, *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          F.struct(*rest).alias("_row")))
    return df.groupBy(*key).agg(best.alias("_best")).select(
        *key, *[F.col("_best._row")[c].alias(c) for c in rest])
