"""Samples of rows to fit a model on, of a size that does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_hash(rows: DataFrame, limit: int, total: int, *ties: str) -> DataFrame:
    """The first ``limit`` of ``total`` rows by a hash of ``doc_id``, then by ``ties``.

    Hashes are spread evenly, so all but about twice ``limit`` rows are left out where they
    are read, and only the rest is sorted.  Where most rows repeat a few ids, the sample can
    be smaller.  An empty table gives an empty sample.
    """
    spot, share = F.xxhash64("doc_id"), 2 * limit / max(total, 1)
    near = rows if share >= 1 else rows.where(spot < int(share * 2 ** 64) - 2 ** 63)
    return near.orderBy(spot, *ties).limit(limit)
