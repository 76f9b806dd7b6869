"""Unit tests for column functions. All malformed inputs are synthetic."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from voltmart.functions import documents, fields, keys, ratios
from voltmart.sources.inputs import create_literal_df


def evaluate(spark, column, rows, schema="text string"):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_literal_df(spark, rows, schema).select(column).collect()
    ]


def is_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return False
    return True


VALID_JSON = '{"meta": {"a": [1.5e3, true]}, "data": [["x\\u00e9", null], 7]}'
NON_STANDARD_JSON = [
    "{'data': [[1]]}",
    '{"data": [[NaN]]}',
    '{"data": [[01]]}',
    '{"data": [[1],]}',
    '{"data": [["a\tb"]]}',
]
INJECTION_PAYLOADS = [
    '1,{"end_of_document":true}]}',
    '{"data":[[1]]},{"end_of_document":true}]} x',
    "1]}",
    "1,2",
    '"open',
]
INJECTION_PAYLOADS += ['{"data":[["a"]]}],"values":[{"data":[["b"]]}']
NON_STANDARD_JSON += [
    '{"data": [[01.5]]}',
    '{"data": [[1., 1.5]]}',
    '{"data": [[+1.5]]}',
    '{"data": [[1.5]], 2.5: 1}',
]
TEXTS = [
    None,
    " ",
    "null",
    " 17\n",
    '"text"',
    *NON_STANDARD_JSON,
    *INJECTION_PAYLOADS,
    *(VALID_JSON[:end] for end in range(len(VALID_JSON) + 1)),
]


def test_is_valid_json_matches_strict_parser(spark):
    texts = TEXTS + [
        VALID_JSON[:index] + VALID_JSON[index + 1 :] for index in range(len(VALID_JSON))
    ]
    results = evaluate(spark, documents.is_valid_json("text"), texts)
    assert [
        text
        for text, is_valid in zip(texts, results, strict=True)
        if is_valid != is_json(text)
    ] == []


def test_invalid_json_yields_no_records(spark):
    invalid_texts = [text for text in TEXTS if not is_json(text)]
    assert set(evaluate(spark, documents.record_count("text"), invalid_texts)) == {0}
    assert evaluate(spark, documents.document_records("text"), invalid_texts) == [
        None
    ] * len(invalid_texts)


@pytest.mark.parametrize(
    ("text", "records"),
    [
        (
            '{"data": [[2021, "2021", null, true, [1], {"a":1}]]}',
            [["2021", "2021", None, "true", "[1]", '{"a":1}']],
        ),
        (
            '{"data": [["a"], "[\\"b\\"]", null, 3, {}, [], [null]]}',
            [["a"], None, None, None, None, [], [None]],
        ),
        ('{"data": [[%s]]}' % ("9" * 24), [["9" * 24]]),
        ('{"data": [["a"]], "end_of_document": "x", "fault": 1}', [["a"]]),
        ('{"data": [["a"], {"k": 1, "k": 2}]}', [["a"], None]),
        ('{"data": ["[\\"b\\"]", {"k": 1, "k": 2}, "\\u005b]"]}', [None, None, None]),
        (
            '{"data": [[84.50, 12345678.5 ,0.0004,1e2,\n-0]]}',
            [["84.50", "12345678.5", "0.0004", "1e2", "-0"]],
        ),
        ('{"data": [[-0], [1E+2]]}', [["-0"], ["1E+2"]]),
        (
            '{"n": 1.0, "data": [["\\"1.50,", -7, 0, 0.10]]}',
            [['"1.50,', "-7", "0", "0.10"]],
        ),
        ('{"data": [[[1.50], {"a":2e-3}]]}', [["[1.50]", '{"a":2e-3}']]),
        ('{"data": []}', []),
        ('{"DATA": [["a"]], "meta": {"data": [["b"]]}}', None),
        ('[{"data": [["a"]]}]', None),
    ],
)
def test_document_records_extracts_top_level_data_array(spark, text, records):
    assert evaluate(spark, documents.document_records("text"), [text]) == [records]


def test_unquoted_numbers_are_parsed_from_source_text_in_large_documents(spark):
    text = '{"data": [%s[84.50, 12345678.5, 0.0004, 1e2, -0]]}' % (
        '["a\\n", 1], ' * 50_000
    )
    parsed_numbers = F.transform(
        F.element_at(documents.document_records("text"), -1), fields.whole_number
    )
    assert evaluate(spark, parsed_numbers, [text]) == [[85, 12345679, 0, None, 0]]


def test_numbers_round_half_away_from_zero_and_fit_64_bits(spark):
    max_long = 2**63 - 1
    valid_cases = {
        " 2021 ": 2021,
        "84.5": 85,
        "-84.5": -85,
        "+.4": 0,
        "5.": 5,
        "0" * 50 + "7": 7,
        "1." + "4" * 60: 1,
    }
    valid_cases |= {f"{max_long}.4": max_long, f"-{max_long}.5": -max_long - 1}
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            ".",
            "1e3",
            "n/a",
            "$41,250",
            "7\n",
            "\t7",
            "٣",
            f"{max_long}.5",
            "9" * 50,
        ]
    )
    expected = valid_cases | invalid_cases
    assert evaluate(spark, fields.whole_number(F.col("text")), expected) == list(
        expected.values()
    )


def test_points_must_be_well_formed_and_within_coordinate_bounds(spark):
    expected = {
        "POINT (-122.3 47.6)": (-122.3, 47.6),
        " point( 180  -90 ) ": (180.0, -90.0),
    }
    expected |= dict.fromkeys(
        [
            None,
            "abc",
            "POINT (47.6 -122.3)",
            "POINT (1)",
            "POINT (1 2 3)",
            "POINT (1e1 2)",
        ]
    )
    assert evaluate(
        spark, fields.make_point(*fields.parse_coordinates(F.col("text"))), expected
    ) == list(expected.values())


def test_key_split_disambiguates_delimiter_collisions(spark):
    rows = [("é|b", "c"), ("é", "b|c"), (None, "c"), ("", "c")]
    columns = ("a", "b")
    digests = [
        hashlib.md5(text.encode()).hexdigest()
        for text in ("é|b|c", "é|b|c", "|c", "|c")
    ]
    assert (
        evaluate(spark, keys.hash_key(columns), rows, "a string, b string") == digests
    )
    assert evaluate(spark, keys.key_split(columns), rows, "a string, b string") == [
        "3,1",
        "1,3",
        "",
        "",
    ]


@pytest.mark.parametrize(
    ("ratio", "expected"),
    [
        (
            ratios.growth_percent,
            {(2001, 2000): 0.1, (1999, 2000): -0.1, (2023, 2000): 1.2},
        ),
        (ratios.growth_percent, {(5, 0): None, (5, None): None}),
        (
            ratios.display_percent,
            {(1, 2000): 0.0, (3, 2000): 0.2, (5, 2000): 0.2, (0, 0): None},
        ),
    ],
)
def test_ratios_use_expected_rounding_mode(spark, ratio, expected):
    assert evaluate(
        spark, ratio(F.col("a"), F.col("b")), expected, "a long, b long"
    ) == list(expected.values())
