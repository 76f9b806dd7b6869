"""Dashboard panels keyed by name, each computed from the lake's stored tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from voltmart.dashboards import monitoring
from voltmart.dashboards.insights import InsightsDashboard, top_makes_by_county
from voltmart.lake import Lake
from voltmart.quality.reconciliation import stored_counts

Panel = Callable[[Lake], DataFrame]


def _make_insights_panel(panel: Callable[[InsightsDashboard], DataFrame]) -> Panel:
    return lambda lake: panel(InsightsDashboard.of_lake(lake))


PANELS: dict[str, Panel] = {
    "headline": _make_insights_panel(InsightsDashboard.headline),
    "year_make_table": _make_insights_panel(InsightsDashboard.year_make_table),
    "county_table": _make_insights_panel(InsightsDashboard.county_table),
    "county_type_table": _make_insights_panel(InsightsDashboard.county_type_table),
    "top_makes": _make_insights_panel(InsightsDashboard.top_makes),
    "make_summary": _make_insights_panel(InsightsDashboard.make_summary),
    "county_detail": _make_insights_panel(InsightsDashboard.county_detail),
    "ev_type_by_year": _make_insights_panel(InsightsDashboard.ev_type_by_year),
    "bev_share": _make_insights_panel(InsightsDashboard.bev_share),
    "range_coverage": _make_insights_panel(InsightsDashboard.range_coverage),
    "weighted_range_by_year": _make_insights_panel(
        InsightsDashboard.weighted_range_by_year
    ),
    "exact_range_by_year": _make_insights_panel(InsightsDashboard.exact_range_by_year),
    "top_makes_by_county": lambda lake: top_makes_by_county(lake.silver.read()),
    "quality_headline": lambda lake: monitoring.headline(
        stored_counts(lake), lake.audit.read()
    ),
    "reconciliation_history": lambda lake: monitoring.reconciliation_history(
        lake.audit.read()
    ),
    "recent_results": lambda lake: monitoring.recent_results(
        lake.metric_results.read()
    ),
    "recent_totals": lambda lake: monitoring.recent_totals(lake.metric_results.read()),
    "flagged_results": lambda lake: monitoring.flagged_results(
        lake.metric_results.read()
    ),
    "metric_totals": lambda lake: monitoring.metric_totals(lake.metric_results.read()),
    "freshness_history": lambda lake: monitoring.freshness_history(
        lake.metric_results.read()
    ),
    "refresh_status": lambda lake: monitoring.refresh_status(lake.refresh_log.read()),
}
