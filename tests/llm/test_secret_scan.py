"""All credentials in these tests are synthetic."""

import random
import re
import string
from collections import Counter
from hashlib import sha256

from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, documents
from voltmart.llm.queries import secret_findings
from voltmart.llm.secret_scan import scan_for_secrets

HIGH_CONFIDENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def random_string(seed, length, alphabet=string.ascii_letters + string.digits * 3):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_high_confidence_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_high_confidence_spans_match_reference_scan_and_are_always_reported(
    spark, tmp_path
):
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "é😀",
        "AKIA",
        "abc",
    ]
    fragments += [
        "AKIA1234567",
        "AKIA1234567",
        "0123456789abcdef",
        random_string(1, 31, "0123456789abcdef"),
    ]
    fragments += [random_string(2, 12), "token=abc", "password='"]
    rows = [
        (seed, random_string(seed, 25, fragments), f"owner {seed % 9}")
        for seed in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (300, f"{LONG_TEXT} secret={random_string(3, 20)}"),
        rows[0],
        (None, rows[1][1]),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    expected = Counter()
    for doc_id, text, *_ in rows:
        spans = find_high_confidence_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans)
            for kind, *_ in HIGH_CONFIDENCE_RULES
        ]
        expected[
            doc_id, *counts, sha256(",".join(spans).encode()).hexdigest(), *spans
        ] += 1
    findings = secret_findings(spark, str(tmp_path)).collect()
    assert (
        Counter(
            (*row[:5], *re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans))
            for row in findings
        )
        == expected
    )


def test_assignment_span_starts_at_key_and_is_classified_by_value(spark):
    value = random_string(10, 32, "0123456789abcdef")
    rows = [
        (1, f'😀 Token = "{value}" password=short', "one"),
        (2, f"api_key:{value}", "fork"),
    ]
    scanned = (
        scan_for_secrets(documents(spark, rows), repository="doc_id", owner="source")
        .orderBy("doc_id")
        .collect()
    )
    assert [[(s.kind, s.start, s.end) for s in row.secrets] for row in scanned] == [
        [("assign", 2, 43), ("hex", 11, 43)],
        [("assign", 0, 40), ("hex", 8, 40)],
    ]
    assert [[s.value_start for s in row.secrets] for row in scanned] == [
        [11, 11],
        [8, 8],
    ]
    verdicts = {
        (s.value_sha256, s.owners, s.verdict) for row in scanned for s in row.secrets
    }
    assert verdicts == {(sha256(value.encode()).hexdigest(), 2, "shared")}


def test_owner_count_distinguishes_copied_examples_from_live_credentials(spark):
    example_text = f"token={random_string(4, 20)} and {random_string(5, 40)}"
    live_text = f"token={random_string(6, 20)} and {random_string(7, 40)} https://me:{random_string(8, 12)}@host"
    rows = [(doc_id, example_text, f"owner {doc_id % 4}") for doc_id in range(40)]
    rows += [
        (doc_id, live_text, None) for doc_id in (100, 101, 102, 103, 104, 105, 105)
    ]
    rows += [
        (200, f"Bearer {random_string(9, 24)}", "one"),
        (201, f"Bearer {random_string(9, 24)}", "fork"),
    ]
    rows += [
        (
            300,
            "password = changeme123 a_rather_long_name_of_some_function_in_version_2",
            "one",
        )
    ]
    scanned = scan_for_secrets(
        documents(spark, rows), repository="doc_id", owner="source"
    ).collect()
    findings = {
        row.doc_id: [(s.kind, s.repositories, s.owners, s.verdict) for s in row.secrets]
        for row in scanned
    }
    assert len(scanned) == len(rows)
    assert findings[0] == [("assign", 40, 4, "example")]
    assert findings[105] == [
        ("assign", 6, 1, "live"),
        ("random", 6, 1, "live"),
        ("url_password", 6, 1, "live"),
    ]
    assert findings[200] == [("bearer", 2, 2, "shared")]
    assert findings[300] == [("assign", 1, 1, "placeholder")]


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_for_secrets(
            documents(spark, []), repository="doc_id", owner="source"
        ).count()
        == 0
    )
