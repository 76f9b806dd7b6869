"""Impute the electric range of vehicles that have not been researched yet.

Log range is modelled as a yearly trend plus an intercept per variant (make, model, year and EV type).
The intercept is estimated by hierarchical shrinkage from EV type down to the exact variant: at each
level, larger groups give their own mean more weight. An unseen model or year therefore falls back to
the closest group with training data. The model is fitted from per-variant sums after one scan of silver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.functions.keys import blank_as_null
from voltmart.functions.rules import is_implausible_year, is_researched
from voltmart.operators.joins import lookup_join
from voltmart.sources.scratch import materialize

VARIANT_COLUMNS = ("make", "model", "model_year", "ev_type")
FAMILY_COLUMNS = ("make", "model", "ev_type")
GROUPING_LEVELS = (
    ("ev_type",),
    ("make", "ev_type"),
    ("model",),
    ("make", "model"),
    FAMILY_COLUMNS,
    VARIANT_COLUMNS,
)

# Weight of the coarser estimate, as a pseudo-count of vehicles in the finer group.
PRIOR_WEIGHT = 0.5
# Ridge penalty that prevents a small sample from producing a steep trend.
TREND_DAMPING = 10.0
DEFAULT_RANGE_MILES = 100.0
HOLDOUT_ID_SUFFIX = "7"


def assign_splits(silver: DataFrame) -> DataFrame:
    """Set ``row_role`` to ``missing`` if unresearched, or ``train``/``holdout`` if labelled; drop other rows."""
    is_labelled = is_researched() & (F.col("electric_range") > 0)
    split = (
        F.when(~is_researched(), "missing")
        .when(
            is_labelled & F.col("dol_vehicle_id").endswith(HOLDOUT_ID_SUFFIX), "holdout"
        )
        .when(is_labelled, "train")
    )
    return silver.withColumn("row_role", split).where(F.col("row_role").isNotNull())


def _fit_yearly_trend(variants: DataFrame) -> tuple[float, float, float | None]:
    """Return the within-family yearly slope, mean year and mean log range of the training data."""
    count = F.col("vehicles")
    year = F.col("year")
    log_sum = F.col("log_sum")
    families = variants.groupBy(*FAMILY_COLUMNS).agg(
        F.sum(count).alias("all_vehicles"),
        F.sum(log_sum).alias("all_log_sum"),
        F.sum(F.when(year.isNotNull(), count)).alias("n"),
        F.sum(year * count).alias("x"),
        F.sum(year * year * count).alias("xx"),
        F.sum(F.when(year.isNotNull(), log_sum)).alias("y"),
        F.sum(year * log_sum).alias("xy"),
    )
    n, x = F.col("n"), F.col("x")
    stats = families.agg(
        F.sum(F.col("xy") - F.try_divide(x * F.col("y"), n)).alias("covariation"),
        F.sum(F.col("xx") - F.try_divide(x * x, n)).alias("variation"),
        F.try_divide(F.sum(x), F.sum(n)).alias("mean_year"),
        F.try_divide(F.sum("all_log_sum"), F.sum("all_vehicles")).alias("mean_log"),
    ).first()
    slope = (stats.covariation or 0.0) / ((stats.variation or 0.0) + TREND_DAMPING)
    return slope, stats.mean_year or 0.0, stats.mean_log


def fit_range_estimates(df: DataFrame, current_year: int) -> DataFrame:
    """Fit on the ``train`` split and return an ``estimated_range`` for every variant in ``df``."""
    is_training = F.col("row_role") == "train"
    year_offset = F.when(
        ~is_implausible_year(F.col("model_year"), current_year),
        F.col("model_year") - current_year,
    )
    variants = df.groupBy(*VARIANT_COLUMNS).agg(
        F.count_if(is_training).alias("vehicles"),
        F.sum(F.when(is_training, F.log("electric_range"))).alias("log_sum"),
    )
    variants = materialize(variants.withColumn("year", year_offset.cast("double")))

    slope, mean_year, mean_log = _fit_yearly_trend(variants)
    if mean_log is None:
        return variants.select(
            *VARIANT_COLUMNS, F.lit(DEFAULT_RANGE_MILES).alias("estimated_range")
        )

    variants = variants.withColumn(
        "trend", slope * F.coalesce(F.col("year") - mean_year, F.lit(0.0))
    )
    train_variants = variants.where(F.col("vehicles") > 0)
    estimates = variants.withColumn("level", F.lit(mean_log))
    for group_keys in GROUPING_LEVELS:
        # Groups with a null or empty key do not contribute an estimate.
        group_stats = train_variants.groupBy(
            *(blank_as_null(variants.schema[name]).alias(name) for name in group_keys)
        ).agg(
            F.sum("vehicles").alias("known"),
            F.sum(F.col("log_sum") - F.col("trend") * F.col("vehicles")).alias(
                "known_sum"
            ),
        )
        smoothed_mean = (F.col("known_sum") + PRIOR_WEIGHT * F.col("level")) / (
            F.col("known") + PRIOR_WEIGHT
        )
        estimates = lookup_join(
            estimates, group_stats.dropna(subset=list(group_keys)), group_keys
        )
        estimates = estimates.withColumn(
            "level", F.coalesce(smoothed_mean, "level")
        ).drop("known", "known_sum")
    range_miles = F.greatest(
        F.round(F.exp(F.col("level") + F.col("trend")), 1), F.lit(1.0)
    )
    return estimates.select(*VARIANT_COLUMNS, range_miles.alias("estimated_range"))


def estimate_ranges(silver: DataFrame, current_year: int) -> DataFrame:
    """Return the missing and holdout rows with ``estimated_range`` alongside the stored ``electric_range``."""
    df = assign_splits(silver).select(
        "dol_vehicle_id", *VARIANT_COLUMNS, "row_role", "electric_range"
    )
    return lookup_join(
        df.where(F.col("row_role") != "train"),
        fit_range_estimates(df, current_year),
        VARIANT_COLUMNS,
    )


def compute_holdout_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the holdout set's size, mean absolute error and mean absolute percentage error."""
    abs_error = F.abs(F.col("estimated_range") - F.col("electric_range"))
    return estimates.where(F.col("row_role") == "holdout").agg(
        F.count("*").alias("holdout_rows"),
        F.avg(abs_error).alias("mean_error_miles"),
        F.avg(100 * abs_error / F.col("electric_range")).alias("mean_error_pct"),
    )
