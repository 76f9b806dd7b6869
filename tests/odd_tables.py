"""Input tables of edge-case rows that are most likely to break a query.

All data here, including the malformed documents, is synthetic.
"""

import json
from datetime import datetime, timedelta

from tests.samples import (
    BEV,
    PHEV,
    UNRESEARCHED,
    make_audit_row,
    day,
    document,
    make_export,
    random_documents,
    record,
    make_registration,
)

MIXED_TYPE_EXPORT = make_export(
    record("31"),
    "page break",
    None,
    17,
    {"a": 1},
    [],
    json.dumps(record("32")),
    record("33")[:16],
)
NUMERIC_STRINGS = [
    " 2021 ",
    "84.5",
    "-84.5",
    "+7",
    ".5",
    "5.",
    "1e3",
    "n/a",
    "",
    "$41,250",
    "9" * 24,
    "2021\n",
    "٣",
]
NUMBER_RECORDS = [
    record(f"4{i}", model_year=text, base_msrp=text)
    for i, text in enumerate(NUMERIC_STRINGS)
]
MOVED_RECORDS = [
    record("stale", electric_range=10, model="RARE"),
    record("gone", model="NEW"),
]
POINTS = ["point(0 0)", " POINT ( 1.5  -2 ) ", "POINT (181 0)"]
POINTS += ["POINT (1, 2)", "POINT (1e1 2)", "POINT EMPTY", "", None]
MALFORMED_EXPORTS = [
    None,
    "",
    "<html>",
    make_export(record("34"))[:-9],
    make_export(record("35")) + " x",
    make_export(record("36")) * 2,
]
EXPORTS_WITHOUT_RECORDS = [
    "17",
    "null",
    '{"data": "withheld"}',
    '{"data": {"a": [[1]]}}',
    '{"data": []}',
]
EXPORTS_WITHOUT_RECORDS += [f"[{make_export(record('37'))}]"]

EV_RAW = [
    *random_documents(seed=1),
    *[document(MIXED_TYPE_EXPORT, "mixed.json", day(5))] * 3,
    document(make_export(*NUMBER_RECORDS), "numbers.json", day(5)),
    document(
        make_export(
            *(record(f"5{i}", vehicle_location=p) for i, p in enumerate(POINTS))
        ),
        "points.json",
        day(5),
        2,
    ),
    document(
        make_export(
            record(" 1"), record(1), record("1", make="  šquish "), record("x1")
        ),
        "ids.json",
        day(6),
    ),
    document(
        make_export(record("same-time", county="Pine"), record("older", county="Pine")),
        "ties.json",
        day(6),
    ),
    document(make_export(*MOVED_RECORDS), "moves.json", day(6)),
    *(
        document(text, f"broken{i}.json", day(7))
        for i, text in enumerate(MALFORMED_EXPORTS)
    ),
    *(
        document(text, f"bare{i}.json", day(7) + timedelta(minutes=10))
        for i, text in enumerate(EXPORTS_WITHOUT_RECORDS)
    ),
]

EV_REGISTRATIONS = [
    *(
        make_registration(
            str(i), county="Pine", make=f"M{i % 17}", model_year=2015 + i % 3
        )
        for i in range(100, 140)
    ),
    *(
        make_registration(str(i), ev_type=f"T{i % 17}", ingested_at=day(-9))
        for i in range(140, 160)
    ),
    *(
        make_registration(
            str(i), county=f"C{i % 22}", ev_type=PHEV, ingested_at=day(-i % 2)
        )
        for i in range(160, 190)
    ),
    *[make_registration("1", ingested_at=day(-30))] * 2,
    make_registration("1", county="Pine", ingested_at=day(-20)),
    *[make_registration(None, county="Nowhere", model_year=1999, ingested_at=day(-3))]
    * 2,
    make_registration(
        "",
        county="",
        make="",
        model="",
        ev_type="",
        cafv_eligibility="",
        electric_utility="",
    ),
    make_registration(
        "2",
        county=None,
        make=None,
        model=None,
        ev_type=None,
        cafv_eligibility=None,
        electric_utility=None,
    ),
    make_registration(
        "3", county="Ash|Elm", city="Oak", make="A|B", model="C", electric_range=300
    ),
    make_registration(
        "4", county="Ash", city="Elm|Oak", make="A", model="B|C", electric_range=100
    ),
    make_registration("5", state="", census_tract="9", legislative_district=None),
    make_registration("6", state=None, census_tract="10", vehicle_location=None),
    make_registration("7", state="wa", electric_range=999),
    make_registration(
        "8", model_year=None, electric_range=None, electric_utility=" A | B ||A"
    ),
    make_registration("9", model_year=0, electric_range=-1, electric_utility="B|C"),
    make_registration("10", model_year=2029, electric_range=0, electric_utility="|"),
    make_registration(
        "11", model_year=2028, ev_type="BEV or PHEV", county="Île", make="TESLA "
    ),
    make_registration(
        "12",
        model_year=1990,
        cafv_eligibility=UNRESEARCHED.upper(),
        electric_range=0,
        county="😀",
    ),
    make_registration(
        "13", county="￮", vehicle_location={"lon": 0.0, "lat": 0.0}, ev_type=BEV.lower()
    ),
    make_registration("same-time", ingested_at=day(6)),
    make_registration("older", ingested_at=day(9)),
    make_registration("stale", electric_range=400, model="RARE"),
    make_registration("gone", county="Lone", model="LAST"),
]

STAGE_FILES = [
    {
        "file_name": name,
        "modified_at": datetime(2026, 4, 1, 6) + timedelta(hours=hours),
        "file_text": text,
    }
    for name, hours, text in [
        ("mixed.json", -99, MIXED_TYPE_EXPORT),
        ("a/copy (1).json", 0, MIXED_TYPE_EXPORT),
        ("a/copy [2]+50%.json", 1e-6, MIXED_TYPE_EXPORT),
        (
            "a/b/c/d/é*.json",
            1,
            make_export(record("60"), record("60"), record(None)).replace(", ", ",\n"),
        ),
        ("_late/.hidden.json", 30, make_export(record("61"))),
        ("empty.json", 2, ""),
        ("cut.json", 2, MALFORMED_EXPORTS[3]),
        ("scalar.json", 900, "17"),
        ("upper.JSON", 2, MIXED_TYPE_EXPORT),
        ("a/unfinished.json.tmp", 2, MIXED_TYPE_EXPORT),
    ]
]

_MIDNIGHT = datetime(2026, 4, 1)
RUN_AUDIT = [
    make_audit_row(9, _MIDNIGHT - timedelta(days=23, hours=21, minutes=45), "WARN"),
    make_audit_row(8, _MIDNIGHT - timedelta(hours=2), "PASS"),
    make_audit_row(7, _MIDNIGHT - timedelta(hours=1), "FAIL"),
    make_audit_row(6, _MIDNIGHT - timedelta(minutes=30), "warn"),
    make_audit_row(5, _MIDNIGHT - timedelta(minutes=30), "WARN", None),
    make_audit_row(4, _MIDNIGHT - timedelta(minutes=30), "FAIL", ""),
    make_audit_row(3, _MIDNIGHT - timedelta(minutes=30), None),
    make_audit_row(2, _MIDNIGHT + timedelta(microseconds=1), "WARN", None),
    make_audit_row(
        1,
        _MIDNIGHT + timedelta(microseconds=1),
        "FAIL",
        "two\nlines",
        silver_row_count=None,
    ),
]


def _make_metric_result(
    name, value, measured_at=day(0), columns=("a", "b"), **overrides
) -> dict:
    metric = {"metric_database": "DB", "metric_schema": "CORE", "metric_name": name}
    table = {
        "table_database": "REGISTRY",
        "table_schema": "SILVER",
        "table_name": "EV_REGISTRATIONS",
    }
    return (
        {
            "measurement_time": measured_at,
            "column_names": columns,
            "measured_value": value,
        }
        | metric
        | table
        | overrides
    )


METRIC_RESULTS = [
    *(
        _make_metric_result("FRESHNESS", age, day(i))
        for i, age in enumerate([3601, 3600, None])
    ),
    *(_make_metric_result("ROW_COUNT", count, day(1)) for count in [0, 0, 5, -1]),
    *(
        _make_metric_result("NULL_COUNT", 1, columns=columns)
        for columns in [None, [], [None], ["a", None]]
    ),
    _make_metric_result("NULL_COUNT", 2, table_database="registry"),
    _make_metric_result("ROW_COUNT", 0, table_schema=None, metric_database=None),
    _make_metric_result("ORPHAN_FACT_COUNT", None),
]

_REFRESH_COLUMNS = (
    "refresh_id",
    "schema_name",
    "table_name",
    "target_lag",
    "data_timestamp",
    "logged_at",
)
REFRESH_LOG = [
    dict(zip(_REFRESH_COLUMNS, entry, strict=True))
    for entry in [
        (
            1,
            "SILVER",
            "EV_REGISTRATIONS",
            "10 minutes",
            day(1),
            day(1) + timedelta(minutes=10),
        ),
        (2, "SILVER", "EV_REGISTRATIONS", "10 minutes", day(5), day(5)),
        (3, "SILVER", "EV_REGISTRATIONS", "1 hour", day(2), day(8)),
        (4, "SILVER", "EV_REGISTRATIONS", None, None, day(8)),
        (5, "GOLD", "FACT_EV_REGISTRATION", "10 minutes", day(3), day(2)),
        (6, "GOLD", "EV_REGISTRATIONS", "10 minutes", day(9), day(0)),
        (7, "GOLD", "DIM_VEHICLE", "DOWNSTREAM", None, day(0)),
    ]
]

_REQUEST_COLUMNS = (
    "measure_term",
    "group_term",
    "make_filter",
    "type_filter",
    "county_filter",
    "all_states",
)
SEMANTIC_REQUESTS = [
    {"request_id": i, "session_id": i // 4, "turn": i % 2}
    | dict(zip(_REQUEST_COLUMNS, request, strict=True))
    for i, request in enumerate(
        [
            (None, None, None, None, None, None),
            (" AVG_RANGE ", " OEM", None, None, None, True),
            ("avg_range", "year", " tesla ", "BEV", "King", False),
            ("registrations", "region", None, "%", None, None),
            ("avg_msrp", "colour", None, None, None, None),
            ("vehicles", None, None, None, None, None),
            (None, "ingested_at", None, None, None, None),
            (None, "census_tract", None, None, None, None),
            (None, "town", "", "", "", None),
            ("avg_range", "eligibility", None, None, None, None),
            (None, "state", None, None, None, True),
            (None, "powertrain", None, None, "Nowhere", None),
            ("avg_range", "car_model", "a|b", None, None, None),
            ("", "", None, None, None, None),
            ("avg_range", "zip", None, None, "😀", None),
        ]
    )
]

QUESTIONS = [
    None,
    "",
    "KING king?",
    "Pine|X, Alder 98001",
    "district 7 district 70",
    "ÉTÉ",
    "a b one tesla",
] * 2
ANALYST_QUESTIONS = [
    {
        "question_id": question_id,
        "conversation_id": 1,
        "asked_at": day(0),
        "question": text,
    }
    for question_id, text in enumerate(
        [*QUESTIONS, f"{BEV} or {UNRESEARCHED} at North-Light"]
    )
]

TABLES = {
    "stage_files": STAGE_FILES,
    "ev_raw": EV_RAW,
    "ev_registrations": EV_REGISTRATIONS,
    "run_audit": RUN_AUDIT,
    "metric_results": METRIC_RESULTS,
    "refresh_log": REFRESH_LOG,
    "semantic_requests": SEMANTIC_REQUESTS,
    "analyst_questions": ANALYST_QUESTIONS,
}
