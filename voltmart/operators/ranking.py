"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the window group limit on both sides of the shuffle, so even the hottest key
    shuffles at most ``n`` rows from each input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn(rank_col, rank)
        .where(F.col(rank_col) <= n)
        .withColumn(rank_col, F.col(rank_col).cast("long"))
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``version_cols``. Null keys are grouped together."""
    return top_per_key(
        df, key, [F.desc(name) for name in version_cols], 1, "_place"
    ).drop("_place")
