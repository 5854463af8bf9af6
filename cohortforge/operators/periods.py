"""Patient-period operators: dense period grids and carried-forward status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def densify(panel: DataFrame, first: int = 1, last: int = 10,
            key: str = "EMPI", period: str = "period") -> DataFrame:
    """Give every patient of ``panel`` a row for each period ``first``..``last``.

    Existing rows keep their values; added rows hold only the key and period.
    Rows outside the range are kept as they are.  The added rows come from the
    patient's own rows through a window over the patient (a dozen rows at most
    after aggregation), so the panel is computed once and, when it is already
    partitioned by patient, no shuffle is added.
    """
    by_patient = Window.partitionBy(key)
    missing = F.array_except(F.sequence(F.lit(first), F.lit(last)),
                             F.collect_set(period).over(by_patient))
    is_first = F.row_number().over(by_patient.orderBy(period)) == 1
    marked = panel.withColumns({"_missing": F.when(is_first, missing)
                                .otherwise(F.array().cast("array<int>"))})
    rows = F.concat(F.array(F.struct(F.col(period).alias("p"), F.lit(True).alias("real"))),
                    F.transform("_missing", lambda x: F.struct(x.alias("p"), F.lit(False).alias("real"))))
    exploded = marked.withColumn("_row", F.explode(rows))
    others = [c for c in panel.columns if c not in (key, period)]
    return exploded.select(key, F.col("_row.p").alias(period),
                           *[F.when(F.col("_row.real"), F.col(c)).alias(c) for c in others])


def carry_forward_max(panel: DataFrame, value: str, out: str, first: int = 1, last: int = 10,
                      key: str = "EMPI", period: str = "period") -> DataFrame:
    """Running maximum of ``value`` over periods ``first``..this one, NULLs skipped.

    NULL before the first value and outside ``first``..``last``.  The window
    spans one patient's periods, at most ``last - first + 1`` rows per patient
    after densifying, so a patient with many events costs no more than any other.
    """
    w = (Window.partitionBy(key).orderBy(period)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    in_range = F.col(period).between(first, last)
    running = F.max(F.when(in_range, F.col(value))).over(w)
    return panel.withColumn(out, F.when(in_range, running))


def unpivot_periods(wide: DataFrame, prefix: str = "Period_", key: str = "EMPI",
                    value: str = "value", period: str = "period") -> DataFrame:
    """Wide per-period columns (``Period_<n>``) to (key, period, value) rows, NULLs kept."""
    cols = [c for c in wide.columns if c.startswith(prefix)]
    long = wide.unpivot([key], cols, "_name", value)
    return long.select(key, F.regexp_extract("_name", r"(\d+)", 1).cast("int").alias(period), value)
