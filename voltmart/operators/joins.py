"""Null-safe and skew-aware joins."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.sources.scratch import materialize_with_metric

BROADCAST_BYTES = 32 * 2**20

# At most this many keys can each account for more than 0.1% of the rows.
MAX_HOT_KEYS = 1000
HOT_FROM_ROWS = 100_000
SALT_BUCKETS = 256


def all_equal_null_safe(pairs: Iterable[tuple[Column, Column]]) -> Column:
    return reduce(operator.and_, (left.eqNullSafe(right) for left, right in pairs))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``key`` columns with null-safe equality. Supports inner, left, semi and anti joins."""
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = all_equal_null_safe(
        (F.col(name), F.col(alias)) for name, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an inner or left :func:`null_safe_join` where ``rows`` may be skewed on the join key.

    The lookup side is materialized first to estimate its size, and is broadcast if small enough.
    Otherwise the hottest keys are salted and their lookup rows are replicated to every salt bucket.
    """
    lookup, size_bytes = materialize_with_metric(
        lookup, F.sum(F.octet_length(F.to_json(F.struct(*lookup.columns))))
    )
    if size_bytes <= BROADCAST_BYTES:
        return null_safe_join(rows, F.broadcast(lookup), key, how)

    key_hash = F.xxhash64(*key)
    hot_key_counts = (
        rows.groupBy(key_hash.alias("hash"))
        .count()
        .where(F.col("count") >= HOT_FROM_ROWS)
    )
    is_hot = key_hash.isin(
        [
            row["hash"]
            for row in hot_key_counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
        ]
    )
    # The partition id spreads out exact duplicates and, unlike a random number, is stable across retries.
    salt = F.pmod(
        F.hash(F.to_json(F.struct("*")), F.spark_partition_id()), F.lit(SALT_BUCKETS)
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot, SALT_BUCKETS - 1).otherwise(0))
    salted = rows.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    return null_safe_join(
        salted, lookup.withColumn("_salt", F.explode(all_salts)), [*key, "_salt"], how
    ).drop("_salt")
