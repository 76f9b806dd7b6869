"""Forward fill, backward fill and running sums that avoid processing a whole sequence in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.operators.joins import null_safe_join
from voltmart.operators.ranking import top_per_key
from voltmart.sources.scratch import materialize


def fill_nulls_in_order(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    backwards: bool = False,
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the last non-null value for the same key.

    ``order_by`` must be unique within a key; an empty ``key`` treats all rows as one sequence. Set
    ``backwards`` to fill from the next non-null value instead.

    Rows are range-partitioned evenly, regardless of key skew. Each partition is filled independently,
    then its last row supplies the values to carry over to the next partition.
    """
    sort_order, reverse_order = (F.desc, F.asc) if backwards else (F.asc, F.desc)
    sort_cols = [*key, *order_by]

    def build_fill_exprs(window: Window) -> dict:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: F.last(name, ignorenulls=True).over(cumulative_window)
            for name in columns
        }

    partitioned = df.repartitionByRange(*map(sort_order, sort_cols)).withColumn(
        "_slice", F.spark_partition_id()
    )
    partition_window = Window.partitionBy("_slice", *key).orderBy(
        *map(sort_order, order_by)
    )
    partitioned = materialize(
        partitioned.withColumns(build_fill_exprs(partition_window))
    )

    last_rows = top_per_key(
        partitioned, ["_slice"], list(map(reverse_order, sort_cols)), 1, "_place"
    )
    carryover = (
        last_rows.withColumn(
            "_next_slice", F.lead("_slice").over(Window.orderBy("_slice"))
        )
        .withColumns(build_fill_exprs(Window.partitionBy(*key).orderBy("_slice")))
        .select(
            F.col("_next_slice").alias("_slice"),
            *key,
            F.struct(*columns).alias("_earlier"),
        )
    )
    # One row per partition, so the broadcast size is independent of the input row count.
    joined = null_safe_join(
        partitioned, F.broadcast(carryover), ["_slice", *key], "left"
    )
    filled_cols = {name: F.coalesce(name, F.col("_earlier")[name]) for name in columns}
    return joined.withColumns(filled_cols).select(df.columns)


def with_exclusive_running_sum(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the sum of ``value_col`` over the preceding rows for the same key.

    Like :func:`fill_nulls_in_order`, this works within evenly sized range partitions and carries one row
    per partition over to the next. Rows that tie on ``order_by`` are accumulated one at a time.
    """

    def running_sum(window: Window, column: str) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    partitioned = df.repartitionByRange(*key, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    partitioned = materialize(
        partitioned.withColumn(
            output_col,
            running_sum(
                Window.partitionBy("_slice", *key).orderBy(*order_by), value_col
            ),
        )
    )

    totals = partitioned.groupBy("_slice", *key).agg(F.sum(value_col).alias("_total"))
    carryover = top_per_key(
        totals, ["_slice"], list(map(F.desc, key)), 1, "_place"
    ).select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
        *key,
        running_sum(Window.partitionBy(*key).orderBy(totals["_slice"]), "_total").alias(
            "_earlier"
        ),
    )
    # One row per partition, so the broadcast size is independent of the input row count.
    joined = null_safe_join(
        partitioned, F.broadcast(carryover), ["_slice", *key], "left"
    )
    return joined.select(
        *df.columns,
        (F.col(output_col) - F.col(value_col) + F.coalesce("_earlier", F.lit(0))).alias(
            output_col
        ),
    )
