from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, collect_row_counts, documents
from voltmart.llm.corpus import (
    MAX_BROADCAST_KEYS,
    join_documents,
    filter_kept_documents,
    row_key,
)

pytestmark = pytest.mark.parametrize(
    "broadcast_keys", [MAX_BROADCAST_KEYS, 0], ids=["broadcast", "shuffled"]
)

DROPPED_IDS = (902, 908)
EXPECTED_ROW_COUNTS = Counter(
    {row for row in EDGE_CASE_ROWS if row[0] not in DROPPED_IDS}
)


def make_keep_decisions(docs):
    is_first = F.row_number().over(Window.partitionBy("row_key").orderBy("doc_id")) == 1
    is_dropped = F.coalesce(F.col("doc_id").isin(*DROPPED_IDS), F.lit(False))
    return docs.select("doc_id", row_key()).select(
        "row_key", (is_first & ~is_dropped).alias("kept")
    )


def test_join_returns_one_document_per_key(spark, broadcast_keys):
    docs = documents(spark, EDGE_CASE_ROWS)
    joined_df = join_documents(
        docs, make_keep_decisions(docs).where("kept"), broadcast_keys
    )
    assert (
        collect_row_counts(joined_df, "document.doc_id", "document.text")
        == EXPECTED_ROW_COUNTS
    )


def test_filter_returns_kept_rows_once_and_unchanged(spark, broadcast_keys):
    docs = documents(spark, EDGE_CASE_ROWS)
    filtered_df = filter_kept_documents(docs, make_keep_decisions(docs), broadcast_keys)
    assert filtered_df.dtypes == docs.dtypes
    assert collect_row_counts(filtered_df, "doc_id", "text") == EXPECTED_ROW_COUNTS
