"""Temperature mixing: flatten the sources' token shares, then sample each source's budget in permuted blocks.

A source with token share ``p`` gets a weight proportional to ``p ** exponent``. An exponent of 1 preserves
the original distribution, and 0 weights all sources equally. Uses only DataFrame functions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from voltmart.llm.corpus import serialise_metadata, row_key
from voltmart.operators.joins import lookup_join
from voltmart.operators.sequences import with_exclusive_running_sum
from voltmart.sources.scratch import materialize, materialize_with_metric

HALVINGS_PER_JOB, BISECTION_JOBS = 6, 4
REPEATS_PER_BLOCK = 1000


@dataclass(frozen=True)
class MixSettings:
    """Source mixing settings.

    The exponent is lowered from 1 until the weights reach ``target_entropy`` or a source reaches ``max_epochs``.
    ``target_entropy`` is a fraction of the maximum entropy, so 1 targets uniform weights.
    ``budget`` is the size of the mix as a multiple of the corpus token count.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive, and cannot be met with fewer epochs than itself"
            )


def mix_sources(
    docs: DataFrame,
    settings: MixSettings = MixSettings(),
    source_col: str = "source",
    token_count_col: str | None = None,
) -> DataFrame:
    """Return one row for each time a document is sampled, with all its input columns plus:

    ``n_tokens``, from ``token_count_col`` or else the whitespace-delimited word count; ``epoch``, zero-based;
    ``position``, a sort key from 0 to 1 that interleaves the sources evenly; ``source_weight``; and
    ``exponent``.

    A source with n documents is hashed into about sqrt(n) blocks. Each epoch visits the blocks in a new
    order until the source's token budget is exhausted; a document is sampled if its midpoint falls within
    the budget. Each sort therefore covers only about sqrt(n) rows, and a source deviates from its budget
    by at most half a document.

    A null source is treated as a separate source. Documents with no tokens, such as null and empty texts, are
    never sampled. Null ids and duplicate rows are treated as ordinary documents. Up to ``REPEATS_PER_BLOCK``
    rows with the same id and text share a block; larger groups are spread across all blocks. Long texts are
    never truncated. Empty input produces no rows, and existing columns with the output names are overwritten.
    """
    token_count = (
        F.col(token_count_col)
        if token_count_col
        else F.regexp_count("text", F.lit(r"\S+"))
    )
    df = docs.select(
        # Wrap the source in a struct to make joins on it null-safe.
        F.struct(F.col(source_col).alias("name")).alias("source"),
        F.xxhash64(row_key(), F.lit(settings.seed)).alias("draw"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("tokens"),
        F.struct("*").alias("document"),
    )
    df, sampling_index = _build_sampling_index(df)
    totals = sampling_index.groupBy("source").agg(
        F.sum("tokens").alias("source_tokens"),
        F.ceil(F.sqrt(F.count("*"))).alias("blocks"),
    )
    sources, total_tokens = materialize_with_metric(totals, F.sum("source_tokens"))
    exponent, divisor = (
        _find_exponent(sources, total_tokens, settings) if total_tokens else (1.0, 1.0)
    )
    weight = F.pow("source_tokens", F.lit(exponent)) / divisor
    sources = sources.withColumns(
        {"weight": weight, "budget": F.round(weight * settings.budget * total_tokens)}
    )

    block = F.pmod("draw", "blocks")
    visits = _plan_block_visits(
        lookup_join(sampling_index, sources, ["source"], "inner").withColumn(
            "block", block
        ),
        settings.seed,
    )
    block_window = Window.partitionBy("source", "block").orderBy("draw", "tokens")
    docs_with_block = lookup_join(
        df, sources.select("source", "blocks"), ["source"], "inner"
    ).withColumn("block", block)
    candidates = docs_with_block.withColumn(
        "offset", _exclusive_prefix_sum("tokens", block_window)
    ).join(visits, ["source", "block"])
    midpoint = F.col("block_start") + F.col("offset") + F.nullif("tokens", F.lit(0)) / 2
    output_cols = {
        "n_tokens": F.col("tokens"),
        "epoch": F.col("epoch"),
        "position": midpoint / F.col("budget"),
        "source_weight": F.col("weight"),
        "exponent": F.lit(exponent),
    }
    passthrough_cols = {
        name: F.col("document")[name]
        for name in docs.columns
        if name.lower() not in output_cols
    }
    sampled = candidates.where(midpoint <= F.col("budget"))
    return sampled.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | output_cols).items()
        )
    )


def _build_sampling_index(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with skewed ``draw`` keys rehashed, and an index of its rows with tokens, without ``document``."""
    sampling_index = materialize(df.drop("document"))
    draws = sampling_index.groupBy("draw").agg(
        (F.count("*") > REPEATS_PER_BLOCK).alias("is_crowded")
    )
    hot_keys, hot_key_count = materialize_with_metric(
        draws.where("is_crowded"), F.count("*")
    )
    if hot_key_count:
        flagged = lookup_join(df, hot_keys, ["draw"])
        rehashed = _rehash_duplicate_draws(
            flagged.where("is_crowded").drop("is_crowded")
        )
        df = (
            flagged.where(F.isnull("is_crowded"))
            .drop("is_crowded")
            .unionByName(rehashed)
        )
        sampling_index = materialize(df.drop("document"))
    return df, sampling_index.where("tokens > 0")


def _rehash_duplicate_draws(duplicates: DataFrame) -> DataFrame:
    """Number the rows of each ``draw`` in evenly sized slices, then rehash ``draw`` with that row number."""
    row_id = F.monotonically_increasing_id().alias("serial")
    with_ids = materialize(
        duplicates.select(
            "*", serialise_metadata(F.col("document")), row_id, F.lit(1).alias("one")
        )
    )
    numbered = with_exclusive_running_sum(
        with_ids, ["draw"], ["others", "serial"], "one", "number"
    )
    return numbered.withColumn("draw", F.xxhash64("draw", "number")).select(
        duplicates.columns
    )


def _find_exponent(
    sources: DataFrame, total_tokens: int, settings: MixSettings
) -> tuple[float, float]:
    """Return the exponent and its normalising constant, the sum of ``source_tokens ** exponent``.

    Entropy and epochs both increase as the exponent decreases, so one bisection finds the first binding constraint.
    """

    def evaluate(exponents: list[float]) -> dict[float, Row]:
        source_tokens = F.col("source_tokens")
        raw_weight = F.pow(source_tokens, "exponent")
        metrics = (
            sources.select(source_tokens, F.explode(F.lit(exponents)).alias("exponent"))
            .groupBy("exponent")
            .agg(
                F.count("*").alias("sources"),
                F.sum(raw_weight).alias("divisor"),
                (
                    F.log(F.sum(raw_weight))
                    - F.sum(raw_weight * F.log(raw_weight)) / F.sum(raw_weight)
                ).alias("entropy"),
                (
                    F.max(raw_weight / source_tokens)
                    / F.sum(raw_weight)
                    * settings.budget
                    * total_tokens
                ).alias("epochs"),
            )
        )
        return {row["exponent"]: row for row in metrics.collect()}

    def is_exponent_too_low(row: Row) -> bool:
        target = settings.target_entropy * math.log(row["sources"])
        return (
            row["sources"] == 1
            or row["entropy"] > target
            or row["epochs"] > settings.max_epochs
        )

    solution = _bisect(evaluate, is_exponent_too_low)
    return solution["exponent"], solution["divisor"]


def _bisect(
    evaluate: Callable[[list[float]], dict[float, Row]],
    is_too_low: Callable[[Row], bool],
) -> Row:
    """Return the metrics at the lowest point in [0, 1] where ``is_too_low`` is false, or at 1 if there is none.

    Each Spark job evaluates every midpoint that the next few bisection steps could need.
    """
    low, high, steps = 0.0, 1.0, 2**HALVINGS_PER_JOB
    for _ in range(BISECTION_JOBS):
        metrics = evaluate(
            [low + (high - low) * step / steps for step in range(steps + 1)]
        )
        if is_too_low(metrics[high]):
            break
        if not is_too_low(metrics[low]):
            return metrics[low]
        for _ in range(HALVINGS_PER_JOB):
            midpoint = (low + high) / 2
            low, high = (
                (midpoint, high) if is_too_low(metrics[midpoint]) else (low, midpoint)
            )
    return metrics[high]


def _plan_block_visits(sampling_index: DataFrame, seed: int) -> DataFrame:
    """Return each (block, epoch) pair that starts within its source's budget, with its starting token offset."""
    blocks = sampling_index.groupBy(
        "source", "block", "source_tokens", "weight", "budget"
    ).agg(F.sum("tokens").alias("tokens"))
    last_epoch = F.floor(F.col("budget") / F.col("source_tokens"))
    visits = blocks.withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    sort_key = F.xxhash64("source", "epoch", "block", F.lit(seed))
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    start = F.col("epoch") * F.col("source_tokens") + _exclusive_prefix_sum(
        "tokens", epoch_window
    )
    visits = visits.select(
        "source", "block", "epoch", "weight", "budget", start.alias("block_start")
    )
    return visits.where("block_start < budget")


def _exclusive_prefix_sum(col_name: str, window: Window) -> Column:
    return F.sum(col_name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(col_name)
