"""Samples of a bounded number of rows, for models that are fitted in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_sample(rows: DataFrame, size: int) -> DataFrame:
    """Distinct rows picked by hash: all if there are at most about ``size``, else some more than ``size``.

    Copies of a row count once.  Rows beyond a bound on the hash go where they
    are read, so what is sorted or collected afterwards does not grow with the input.
    """
    mark = F.xxhash64(*rows.columns)
    kinds = rows.agg(F.approx_count_distinct(mark, 0.02)).first()[0]
    # the margin covers the error of the estimate and the scatter of the hashes
    share = (1.2 * size + 10 * size ** 0.5) / max(kinds, 1)
    few = rows.where(mark < int(-2 ** 63 + share * 2 ** 64)) if share < 1 else rows
    return few.dropDuplicates()
