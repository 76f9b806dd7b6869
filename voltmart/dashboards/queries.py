"""Predefined queries, one per dashboard panel."""

from pyspark.sql import DataFrame, SparkSession

from voltmart.dashboards import insights, monitoring
from voltmart.gold.aggregates import write_aggregates
from voltmart.lake import Lake
from voltmart.quality.reconciliation import counts_from_refresh_log
from voltmart.sources.inputs import read_table


def _load_insights_dashboard(
    spark: SparkSession, data_dir: str
) -> insights.InsightsDashboard:
    return insights.InsightsDashboard.of_silver(
        read_table(spark, data_dir, "ev_registrations")
    )


def insights_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the aggregates, register them as sorted ``insights_*`` views, and return the headline KPIs."""
    lake = Lake.fresh(spark, "insights")
    write_aggregates(lake, read_table(spark, data_dir, "ev_registrations"))
    dashboard = insights.InsightsDashboard.of_lake(lake)
    dashboard.register_tables()
    return dashboard.headline()


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 makes by in-state registrations."""
    return _load_insights_dashboard(spark, data_dir).top_makes()


def make_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each make's in-state registrations and the unweighted mean of its group average ranges."""
    return _load_insights_dashboard(spark, data_dir).make_summary()


def county_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's sort position, total and registrations by EV type."""
    return _load_insights_dashboard(spark, data_dir).county_detail()


def top_makes_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 makes in each county, with their market share."""
    return insights.top_makes_by_county(read_table(spark, data_dir, "ev_registrations"))


def ev_type_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return in-state registrations by model year and EV type, zero-filling missing pairs."""
    return _load_insights_dashboard(spark, data_dir).ev_type_by_year()


def bev_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-state BEV and PHEV totals and the BEV share."""
    return _load_insights_dashboard(spark, data_dir).bev_share()


def range_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-state registrations included in and excluded from the range chart."""
    return _load_insights_dashboard(spark, data_dir).range_coverage()


def weighted_range_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range chart's average range per model year, weighting groups by registration count."""
    return _load_insights_dashboard(spark, data_dir).weighted_range_by_year()


def exact_range_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average range per model year, weighting all researched in-state vehicles equally."""
    return _load_insights_dashboard(spark, data_dir).exact_range_by_year()


def quality_dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each layer's row count after a full refresh from bronze, and the latest reconciliation status."""
    counts = counts_from_refresh_log(read_table(spark, data_dir, "ev_raw"))
    return monitoring.headline(counts, read_table(spark, data_dir, "run_audit"))


def reconciliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 reconciliation runs."""
    return monitoring.reconciliation_history(read_table(spark, data_dir, "run_audit"))


def recent_metric_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 quality metric results for this registry."""
    return monitoring.recent_results(read_table(spark, data_dir, "metric_results"))


def recent_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero count and sum of values per metric across the latest 100 results."""
    return monitoring.recent_totals(read_table(spark, data_dir, "metric_results"))


def failing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged results that are non-zero or fail their metric's rule."""
    return monitoring.flagged_results(read_table(spark, data_dir, "metric_results"))


def metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and sum of logged values per metric."""
    return monitoring.metric_totals(read_table(spark, data_dir, "metric_results"))


def freshness_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all silver freshness results, each labelled fresh or stale."""
    return monitoring.freshness_history(read_table(spark, data_dir, "metric_results"))


def refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each derived table's refresh settings, scheduling state and latest data timestamp."""
    return monitoring.refresh_status(read_table(spark, data_dir, "refresh_log"))
