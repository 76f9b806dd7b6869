"""Small test corpora. All texts are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from voltmart.sources.inputs import create_literal_df

_SYLLABLES = ["ka", "lo", "mi", "ne", "pü", "ra", "so", "té", "vi", "zo", "ann", "est"]
# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row_key digest salt kept keep_id node bag size class_id score n_tokens n_bytes position epoch document "
    "variant edges place others label benchmark_matches pii_kinds secrets row owner block"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    return " ".join(
        word if position in positions else original
        for position, original in enumerate(text.split())
    )


def count_shingles(text: str | None, size: int = 5) -> Counter:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    if not words:
        return Counter([text or ""])
    return Counter(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    )


def similarity(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


LONG_TEXT = generate_text(1, 80_000)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (904, "?!"),
    (905, "one"),
    (906, generate_text(2, 60)),
    (906, generate_text(2, 60)),
    (906, generate_text(3, 60)),
    (None, generate_text(2, 60)),
    (None, generate_text(4, 60)),
    (None, None),
    (-907, "日本語のテキスト 😀 naïve\u00a0café \x00 end"),
    (908, LONG_TEXT),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (id, text[, source]) rows, adding ``CONFLICTING_COLUMNS``, a dotted column and a map."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs = create_literal_df(
        spark, padded_rows, "doc_id bigint, text string, source string"
    ).repartition(partitions)
    extra_columns = [f"'extra' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b")]
    return docs.selectExpr("*", *extra_columns, "map('k', 1) AS tags")


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(tuple(row) for row in df.select(*columns).collect())
