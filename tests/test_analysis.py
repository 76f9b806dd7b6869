"""Validate analyses that cannot be expressed in SQL against brute-force results or holdout rows."""

import random
from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests import odd_tables
from tests.comparison import assert_same_rows
from tests.samples import (
    BEV,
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
from voltmart.analysis import estimates, missing_range
from voltmart.analysis.hotspots import find_hotspots
from voltmart.sources.inputs import read_table


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def approx_distinct(items):
    """Return a matcher for the distinct count of non-null ``items``, with 5% tolerance."""
    count = len(set(items) - {None})
    return pytest.approx(count, rel=0.05) if count else 0


def test_load_sketches_merge_without_rereading_earlier_loads(spark, lake, tmp_path):
    loads = {
        0: [],
        1: [None],
        2: ["", "", *map(str, range(9000))],
        3: [None, *map(str, range(6000, 20000))],
    }

    def append_and_refresh(*load_ids):
        documents = [
            document(
                make_export(*map(record, loads[load_id])),
                f"{load_id}.json",
                day(load_id),
            )
            for load_id in load_ids
        ]
        lake.bronze.append(make_dataframe(spark, "ev_raw", documents))
        return estimates.refresh_load_sketches(lake)

    append_and_refresh(0, 1, 2)
    for file in tmp_path.glob("*/bronze/ev_raw/data/*/*.parquet"):
        file.write_bytes(b"")
    # Append load 2 again to simulate late-arriving rows.
    estimates_df = estimates.estimate_vehicles_per_load(
        append_and_refresh(2, 3)
    ).orderBy("ingested_at")
    cumulative_ids = []
    for row, (load_id, ids) in zip(estimates_df.collect(), loads.items(), strict=True):
        cumulative_ids += ids
        assert tuple(row) == (
            day(load_id),
            len(ids) * (2 if load_id == 2 else 1),
            approx_distinct(ids),
            approx_distinct(cumulative_ids),
        )


def test_county_cardinality_estimates_are_close_to_exact_counts(spark):
    base_rows = [
        make_registration(str(i), model=f"M{i % 300}", vin_prefix=str(i % 4000))
        for i in range(30000)
    ]
    rows = base_rows + base_rows[:5000] + odd_tables.EV_REGISTRATIONS
    rows_by_county = group_by_key(
        (row["county"], row) for row in rows if row["state"] == "WA"
    )
    expected = {
        county: (
            len(group),
            *(
                approx_distinct(row[name] for row in group)
                for name in ("dol_vehicle_id", "model", "vin_prefix")
            ),
        )
        for county, group in rows_by_county.items()
    }
    cardinalities_df = estimates.estimate_county_cardinalities(
        make_dataframe(spark, "ev_registrations", rows)
    )
    assert {row[0]: row[1:] for row in cardinalities_df.collect()} == expected


def test_range_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(6)
    rows = [
        make_registration("1", electric_range=int(rng.expovariate(1 / 900)))
        for _ in range(20000)
    ]
    rows += odd_tables.EV_REGISTRATIONS
    groups = group_by_key(
        ((row["model_year"], row["ev_type"]), row["electric_range"])
        for row in rows
        if row["state"] == "WA"
        and row["cafv_eligibility"] is not None
        and (row["electric_range"] or 0) > 0
    )
    actual = estimates.estimate_range_quantiles(
        make_dataframe(spark, "ev_registrations", rows)
    ).collect()
    assert {row[:2]: row.vehicle_count for row in actual} == {
        key: len(ranges) for key, ranges in groups.items()
    }
    for row in actual:
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in groups[row[:2]]
            assert (
                fmean(miles < row[name] for miles in groups[row[:2]]) <= quantile + 0.01
            )
            assert (
                fmean(miles <= row[name] for miles in groups[row[:2]])
                >= quantile - 0.01
            )


def compute_centroid(points):
    return tuple(map(fmean, zip(*points, strict=True)))


def brute_force_hotspots(county_points):
    points_by_county = group_by_key(
        (county, point) for county, point in county_points if county is not None
    )
    top_counties = sorted(
        points_by_county, key=lambda name: (-len(points_by_county[name]), name)
    )[:12]
    centroids = [compute_centroid(points_by_county[name]) for name in top_counties]

    def assign_cluster(point):
        distances = [
            (point[0] - lon) ** 2 + (point[1] - lat) ** 2 for lon, lat in centroids
        ]
        return distances.index(min(distances))

    for _ in range(10):
        clusters = group_by_key(
            (assign_cluster(point), point) for _, point in county_points
        )
        centroids = [
            compute_centroid(clusters[i]) if clusters[i] else centroid
            for i, centroid in enumerate(centroids)
        ]
    return [
        pytest.approx((i + 1, *centroid, len(clusters[i])))
        for i, centroid in enumerate(centroids)
    ]


_RNG = random.Random(8)
RANDOM_POINTS = [
    (
        _RNG.choice([None, "", *"abcdefghijklm"]),
        (_RNG.gauss(-121, 2), _RNG.gauss(47, 1)),
    )
    for _ in range(400)
]
# Both counties have the same initial centroid, so the second cluster stays empty.
TIED_POINTS = [("a", (1.0, 0.0)), ("b", (1.0, 0.0)), (None, (1.0, 0.0))]


@pytest.mark.parametrize(
    "placed",
    [RANDOM_POINTS + RANDOM_POINTS[:1] * 200, TIED_POINTS],
    ids=["scattered", "tied"],
)
def test_hotspots_match_reference_k_means(spark, setting, placed):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    invalid_points = [
        ("a", point)
        for point in [(0.0, 0.0), (181.0, 1.0), (1.0, None), (float("nan"), 1.0)]
    ]
    rows = [
        make_registration("1", county=name, vehicle_location={"lon": x, "lat": y})
        for name, (x, y) in placed + invalid_points
    ]
    rows += [
        make_registration("2", state="OR"),
        make_registration("3", vehicle_location=None),
    ]
    hotspots_df = find_hotspots(make_dataframe(spark, "ev_registrations", rows))
    assert [tuple(row) for row in hotspots_df.collect()] == brute_force_hotspots(placed)


@pytest.fixture(scope="module")
def fleet(spark):
    """Build registrations whose per-model range grows by model year, plus unresearched vehicles of unseen variants."""
    rng, rows = random.Random(9), []
    models = [
        (f"MAKE{i % 6}", f"M{i}", rng.choice([BEV, PHEV]), rng.uniform(30, 330))
        for i in range(40)
    ]
    for vehicle_id in range(3000):
        (make, model, ev_type, miles), year = rng.choice(models), rng.randrange(
            2015, 2026
        )
        miles = round(miles * 1.03 ** (year - 2020) * rng.uniform(0.97, 1.03))
        variant = {"make": make, "model": model, "ev_type": ev_type, "model_year": year}
        rows.append(make_registration(str(vehicle_id), electric_range=miles, **variant))
    unseen = [
        {"make": "NEW"},
        {"model_year": 9999},
        {"model_year": -(2**63)},
        dict.fromkeys(missing_range.VARIANT_COLUMNS),
    ]
    rows += [
        make_registration(
            None, cafv_eligibility=UNRESEARCHED, electric_range=0, **variant
        )
        for variant in unseen * 2
    ]
    return make_dataframe(spark, "ev_registrations", rows)


def test_range_estimates_halve_mae_of_ev_type_mean_baseline(spark, fleet, sample_dir):
    for silver_df in (fleet, read_table(spark, sample_dir, "ev_registrations")):
        rows = missing_range.assign_splits(silver_df).collect()
        splits = group_by_key(
            (row.row_role, (row.ev_type, row.electric_range)) for row in rows
        )
        type_means = {
            ev_type: fmean(ranges)
            for ev_type, ranges in group_by_key(splits["train"]).items()
        }
        global_mean = fmean(miles for _, miles in splits["train"])
        baseline_mae = fmean(
            abs(type_means.get(ev_type, global_mean) - miles)
            for ev_type, miles in splits["holdout"]
        )
        metrics = missing_range.compute_holdout_error(
            missing_range.estimate_ranges(silver_df, 2026)
        ).first()
        assert metrics.holdout_rows == len(splits["holdout"])
        assert metrics.mean_error_miles <= baseline_mae / 2


def test_imputes_all_missing_ranges_without_holdout_leakage(fleet):
    estimates_df = missing_range.estimate_ranges(fleet, 2026).drop("electric_range")
    imputed_ranges = values(
        estimates_df.where(F.col("row_role") == "missing"), "estimated_range"
    )
    assert len(imputed_ranges) == 8
    assert all(20 < miles < 400 for miles in imputed_ranges)

    is_holdout = F.col("dol_vehicle_id").endswith(missing_range.HOLDOUT_ID_SUFFIX)
    corrupted_df = fleet.withColumn(
        "electric_range", F.when(is_holdout, 9999).otherwise(F.col("electric_range"))
    )
    assert_same_rows(
        missing_range.estimate_ranges(corrupted_df, 2026).drop("electric_range"),
        estimates_df,
    )
