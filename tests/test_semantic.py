"""Verify that the semantic model returns the same results from silver and from the star schema."""

import pytest

from tests.comparison import assert_same_rows, run_reference_sql
from tests.samples import (
    PHEV,
    UNRESEARCHED,
    day,
    document,
    make_export,
    make_dataframe,
    record,
    make_registration,
    values,
)
from voltmart import plain_sql
from voltmart.plans.refresh import (
    DIMENSION_STAGE,
    FACT_STAGE,
    SILVER_STAGE,
    refresh_tables,
)
from voltmart.semantic import requests, verified
from voltmart.semantic.answers import answer_all, semantic_query
from voltmart.semantic.model import MODEL, RefusedError
from voltmart.semantic.registers import SilverRegister, StarRegister
from voltmart.sources.inputs import read_table

VERIFIED_QUERIES = {
    "yoy_growth_pct": verified.yearly_growth,
    "top_counties": verified.leading_counties,
    "cafv_eligibility_share": verified.eligibility_breakdown,
    "avg_range_by_model_year": verified.average_range_by_year,
    "utility_adoption": verified.utility_breakdown,
}


@pytest.fixture
def odd_silver(spark, odd_dir):
    return read_table(spark, odd_dir, "ev_registrations")


def test_saved_requests_on_star_schema_match_sql_except_for_empty_string_filters(
    spark, odd_silver, odd_dir
):
    accepted_df = requests.resolve_requests(
        read_table(spark, odd_dir, "semantic_requests")
    ).where(requests.is_accepted())
    results_df = answer_all(StarRegister.of_silver(odd_silver), accepted_df)
    reference_sql = """
        FROM {{semantic/answer_semantic_requests}}
        ANTI JOIN (FROM semantic_requests WHERE '' IN (make_filter, type_filter, county_filter)) USING (request_id)"""
    assert_same_rows(
        results_df, run_reference_sql(odd_dir, plain_sql.expand_includes(reference_sql))
    )


@pytest.mark.parametrize("per_vehicle", [False, True])
def test_silver_and_star_schema_match_on_all_attributes_and_measures(
    odd_silver, per_vehicle
):
    measures = [measure.name for measure in MODEL.measures]
    attributes = [
        attribute.name
        for attribute in MODEL.attributes
        if attribute.dimension or per_vehicle
    ]
    star = StarRegister.of_silver(odd_silver)
    expected = semantic_query(
        SilverRegister(odd_silver), measures, attributes, all_states=True
    ).toArrow()
    assert_same_rows(
        semantic_query(star, measures, attributes, all_states=True), expected
    )


def test_stale_dimensions_do_not_drop_fact_rows(spark, lake):
    for index, stages in enumerate(
        [[SILVER_STAGE, DIMENSION_STAGE, FACT_STAGE], [SILVER_STAGE, FACT_STAGE]]
    ):
        export_json = make_export(record(str(index), county=f"C{index}"))
        lake.bronze.append(
            make_dataframe(
                spark, "ev_raw", [document(export_json, f"{index}.json", day(index))]
            )
        )
        refresh_tables(lake, day(index), "1 day", stages)
    assert values(verified.leading_counties(StarRegister.of_lake(lake)), "county") == [
        "C0",
        "C1",
    ]


def test_model_rules_apply_to_synonyms(spark):
    rows = [
        make_registration("1"),
        make_registration("2", ev_type=PHEV, electric_range=40),
        make_registration("3", cafv_eligibility=UNRESEARCHED, electric_range=0),
        make_registration("4", state="OR", model="FAR", electric_range=300),
        make_registration("5", make="VOLTA"),
    ]
    star = StarRegister.of_silver(make_dataframe(spark, "ev_registrations", rows))

    def run_query(**options):
        result_df = semantic_query(
            star, ["registrations", " AVG_RANGE"], ["Region"], **options
        )
        return values(result_df, "county", "registrations", "avg_range")

    assert run_query(filters={"brand": " tesla "}) == [("King", 3, 120.0)]
    assert run_query(
        filters={"oem": "Tesla", "powertrain": "BEV"}, all_states=True
    ) == [("King", 3, 250.0)]


@pytest.mark.parametrize(
    ("measure", "group", "reason"),
    [
        ("avg_msrp", "make", "list price"),
        ("registrations", "ingested_at", "load time"),
        ("registrations", "hue", "unknown"),
    ],
)
def test_rejects_forbidden_and_unknown_terms_with_reason(
    odd_silver, measure, group, reason
):
    with pytest.raises(RefusedError, match=reason):
        semantic_query(SilverRegister(odd_silver), [measure], [group])
