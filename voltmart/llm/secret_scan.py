"""Detect credentials in a corpus and classify them by their number of distinct repositories and owners.

A value found under many unrelated owners is treated as a copied example. A high-entropy value with
a single owner is probably a live credential. Values are compared only by their SHA-256 digest, and
the plaintext never leaves the task that found it.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.llm.tasks import apply_text_udf
from voltmart.operators.joins import lookup_join
from voltmart.sources.scratch import materialize

LIVE = "live"
SHARED = "shared"
EXAMPLE = "example"
PLACEHOLDER = "placeholder"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting one kind of secret.

    The value is the last capture group of ``pattern``, or the full match if it has no groups. Values
    shorter than ``shortest`` are dropped. Unless ``certain`` is set, only values classified as live or
    shared are reported. The reported span covers the value, or the full match if ``spans_match`` is set.
    Patterns must be compatible with both Python and RE2, so lookahead and lookbehind are not supported.
    """

    kind: str
    pattern: str
    shortest: int = 0
    certain: bool = False
    spans_match: bool = False


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        certain=True,
        spans_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", certain=True),
    SecretRule("hex", r"[0-9a-f]{32,}", certain=True),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*([\w+/=]+(?:[\r\n]+[\w+/=]+)*)",
        64,
    ),
    SecretRule("url_password", r"://[\w.%+-]{1,64}:([\w.%+!$*=~-]{1,128})@", 8),
    SecretRule("bearer", r"Bearer ([\w.~+/-]{20,}=*)"),
    SecretRule(
        "vendor",
        r"(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("random", r"[A-Za-z0-9+_-]{32,}={0,2}"),
)

_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|changeme|placeholder|your[_-]|password|x{5}|0{8}|12345678",
    re.IGNORECASE,
)
_CANDIDATES_DDL = """array<struct<
    start: bigint, rule: int, end: bigint, value_start: bigint, value_sha256: string, looks_live: boolean>>"""
_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "rule": pa.int32(),
        "end": pa.int64(),
        "value_start": pa.int64(),
        "value_sha256": pa.string(),
        "looks_live": pa.bool_(),
    }
)


def scan_for_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    rules: tuple[SecretRule, ...] = SECRET_RULES,
) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array for each input row, sorted by start offset and then rule order.

    Each secret has a ``kind``, ``start`` and exclusive ``end`` offsets in code points of the full text, its
    rule's ``certain`` flag, ``value_start``, ``value_sha256``, the number of distinct ``repositories`` and
    ``owners`` with that value across ``docs``, and a ``verdict``:

    - ``example``: found under at least ``min_example_owners`` owners and ``min_example_repositories`` repositories;
    - ``placeholder``: too predictable to be a credential;
    - ``live``: high entropy with a single owner;
    - ``shared``: high entropy with a few owners, for example after a fork.

    Repositories with the same name but different owners are counted separately. Null counts as one owner,
    or as one repository per owner. Null and empty texts have no secrets. Null ids and duplicate rows are
    preserved and do not inflate the counts. Other columns are ignored, and empty input returns no rows.
    """
    candidates_col = apply_text_udf(
        docs.sparkSession,
        lambda texts: _scan_batch(texts, rules),
        _CANDIDATES_DDL,
        batch_bytes=2**24,
    )
    scanned = docs.select(
        "doc_id",
        F.xxhash64(owner).alias("owner"),
        F.xxhash64(owner, F.isnull(owner), repository).alias("repository"),
        candidates_col.alias("candidates"),
    )
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()))
    candidates = scanned.select(
        "row", "doc_id", "owner", "repository", F.inline("candidates")
    )

    is_example = (F.col("owners") >= min_example_owners) & (
        F.col("repositories") >= min_example_repositories
    )
    verdict = (
        F.when(is_example, EXAMPLE)
        .when(~F.col("looks_live"), PLACEHOLDER)
        .when(F.col("owners") == 1, LIVE)
        .otherwise(SHARED)
    )
    classified = lookup_join(
        candidates, _aggregate_ownership(candidates), ["value_sha256"], "inner"
    ).withColumns(
        {
            "verdict": verdict,
            "kind": F.lit([rule.kind for rule in rules])[F.col("rule")],
            "certain": F.lit([rule.certain for rule in rules])[F.col("rule")],
        }
    )
    docs_with_candidates = (
        classified.groupBy("row", "doc_id")
        .agg(_collect_secrets().alias("secrets"))
        .drop("row")
    )
    return docs_with_candidates.union(
        scanned.where(F.size("candidates") == 0).select("doc_id", F.array())
    )


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count the distinct repositories and owners for each value.

    The first shuffle key includes the repository to avoid skew from values found in a large share of documents.
    """
    value_repositories = candidates.select(
        "value_sha256", "owner", "repository"
    ).distinct()
    counts_by_owner = value_repositories.groupBy("value_sha256", "owner").count()
    return counts_by_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("repositories"), F.count("*").alias("owners")
    )


def _collect_secrets() -> Column:
    secret = F.struct(
        "kind",
        "start",
        "end",
        "certain",
        "value_sha256",
        "repositories",
        "owners",
        "verdict",
        "value_start",
    )
    is_reported = F.col("certain") | F.col("verdict").isin(LIVE, SHARED)
    sortable_secret = F.when(
        is_reported, F.struct("start", "rule", secret.alias("secret"))
    )
    return F.sort_array(F.collect_list(sortable_secret))["secret"]


def _scan_batch(texts: pa.Array, rules: tuple[SecretRule, ...]) -> pa.Array:
    """Prefilter the batch with one combined regex, then scan the few matching texts rule by rule."""
    has_match = pc.match_substring_regex(
        texts, "|".join(rule.pattern for rule in rules)
    )
    candidates: list = [[]] * len(texts)
    for row_idx in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)):
        candidates[row_idx] = list(_scan_text(texts[row_idx].as_py(), rules))
    return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))


def _scan_text(text: str, rules: tuple[SecretRule, ...]) -> Iterator[tuple]:
    """Yield the candidate secrets in ``text``.

    Unless its rule is ``certain``, a value must look like a real secret and not overlap a previously yielded value.
    """
    is_covered = np.zeros(len(text), bool)
    for rule_idx, rule in enumerate(rules):
        pattern = re.compile(rule.pattern, re.ASCII)
        for match in pattern.finditer(text):
            value, (start, end) = match[pattern.groups], match.span(pattern.groups)
            looks_live = _is_likely_secret(value)
            if len(value) >= rule.shortest and (
                rule.certain or looks_live and not is_covered[start:end].any()
            ):
                is_covered[start:end] = True
                span_start, span_end = (
                    match.span() if rule.spans_match else (start, end)
                )
                yield span_start, rule_idx, span_end, start, sha256(
                    value.encode()
                ).hexdigest(), looks_live


def _is_likely_secret(value: str) -> bool:
    """Return whether ``value`` has high Shannon entropy and is neither a placeholder nor a word-like identifier."""
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    has_high_entropy = entropy >= min(3.0, 0.7 * math.log2(len(value) or 1))
    is_word_like = (
        not value.startswith("AKIA")
        and len(re.findall(r"\d[A-Za-z]|[A-Za-z]\d", value)) < 1 + len(value) // 24
    )
    return (
        has_high_entropy and not is_word_like and not _PLACEHOLDER_PATTERN.search(value)
    )
