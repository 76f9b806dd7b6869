"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.llm.tasks import apply_text_udf, ship_package_to_executors
from voltmart.llm.vocabulary import Vocabulary, tokenizer_file


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | None = None, batch_bytes: int = 2**21
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns computed from the full ``text``, without a shuffle.

    Counts match the tokenizer library's output for the full text, without BOS/EOS tokens, truncation
    or padding. Tasks encode about ``batch_bytes`` at a time regardless of how text lengths vary, and
    return only the counts to Spark. Texts of any length are split at safe token boundaries (see
    :mod:`voltmart.llm.vocabulary`); only runs without whitespace have to be encoded in one piece.

    All rows are preserved, including duplicates. Null and empty texts have counts of 0, empty input
    returns no rows, and existing ``n_bytes`` and ``n_tokens`` columns are overwritten.
    """
    spark = docs.sparkSession
    ship_package_to_executors(spark)
    vocabulary = spark.sparkContext.broadcast(
        Vocabulary(tokenizer_path or tokenizer_file())
    )
    n_tokens = apply_text_udf(
        spark,
        lambda texts: pa.array(vocabulary.value.count(texts)),
        "bigint",
        batch_bytes,
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})
