"""Format conversations as training sequences: token ids with special tokens around each turn, plus a loss mask."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltmart.llm.arrays import slices_by_size
from voltmart.llm.chat_template import ChatCodec, ChatTemplate
from voltmart.llm.corpus import sanitise_text
from voltmart.llm.tasks import ship_package_to_executors
from voltmart.llm.vocabulary import Vocabulary, tokenizer_file
from voltmart.operators.joins import lookup_join
from voltmart.operators.sequences import with_exclusive_running_sum
from voltmart.sources.scratch import materialize_with_metric

ENCODED_BYTES = 2**22
_TURN_ORDER = ["lacks_turn", "turn", "role", "text"]
_DECODED_SCHEMA = "struct<formatted: string, turns: array<struct<role: string, text: string>>, loss_text: string>"
_TURN_ARROW_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_DECODED_ARROW_TYPE = pa.struct(
    {
        "formatted": pa.string(),
        "turns": pa.list_(_TURN_ARROW_TYPE),
        "loss_text": pa.string(),
    }
)


def format_conversations(
    turns_df: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = 2**21,
) -> DataFrame:
    """Tokenise rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one sequence per conversation.

    The result has ``conv_id``, ``part``, ``is_whole``, ``input_ids`` and ``loss_mask``. Conversations larger than
    ``part_bytes`` are split at turn boundaries rather than collected in one task. Their rows have ``is_whole``
    set to false, and concatenating their ids in ``part`` order gives the full sequence. No text is split or dropped.

    Null texts and roles become empty strings, and a null ``conv_id`` is treated like any other id. Turns are
    ordered by ``turn`` (nulls last), then role and text; duplicate rows are kept. Other columns are ignored, and
    empty input returns no rows. Only a byte-level vocabulary, such as the default, encodes all text losslessly.
    """
    codec = _broadcast_codec(turns_df.sparkSession, tokenizer_path, template)

    @F.arrow_udf("struct<input_ids: array<int>, loss_mask: array<boolean>>")
    def encode(conversations: pa.Array, sizes: pa.Array) -> pa.Array:
        batches = slices_by_size(sizes.to_numpy(), ENCODED_BYTES)
        return pa.concat_arrays(
            [codec.value.assemble(conversations[batch]) for batch in batches]
        )

    df = turns_df.select(
        "conv_id",
        F.isnull("turn").alias("lacks_turn"),
        "turn",
        sanitise_text("role"),
        sanitise_text(),
    )
    # Add a per-turn overhead for special tokens, so a part cannot hold an unbounded number of empty turns.
    df = df.withColumn("bytes", F.octet_length("role") + F.octet_length("text") + 32)
    grouped = _split_long_conversations(df, part_bytes).groupBy(
        "conv_id", "part", "is_whole"
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER)))
    parts_df = grouped.agg(sorted_turns.alias("turns"), F.sum("bytes").alias("bytes"))
    return parts_df.select(
        "conv_id", "part", "is_whole", F.inline(F.array(encode("turns", "bytes")))
    )


def read_back(
    sequences_df: DataFrame,
    tokenizer_path: str | None = None,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Replace ``input_ids`` and ``loss_mask`` with decoded text, to inspect what a model will be trained on.

    Adds ``formatted`` (the text with special tokens and escapes), ``turns`` (the original turns) and
    ``loss_text`` (the unescaped text selected by the loss mask).
    """
    codec = _broadcast_codec(sequences_df.sparkSession, tokenizer_path, template)

    @F.arrow_udf(_DECODED_SCHEMA)
    def decode(input_ids: pa.Array, masks: pa.Array) -> pa.Array:
        pairs = (
            (np.asarray(ids.values), np.asarray(mask.values))
            for ids, mask in zip(input_ids, masks, strict=True)
        )
        return pa.array(
            [codec.value.read_back(*pair) for pair in pairs], _DECODED_ARROW_TYPE
        )

    decoded_df = sequences_df.withColumn("input_ids", decode("input_ids", "loss_mask"))
    return decoded_df.withColumns(
        {name: F.col("input_ids")[name] for name in _DECODED_ARROW_TYPE.names}
    ).drop("input_ids", "loss_mask")


def _broadcast_codec(
    spark: SparkSession, tokenizer_path: str | None, template: ChatTemplate
) -> Broadcast:
    ship_package_to_executors(spark)
    return spark.sparkContext.broadcast(
        ChatCodec(Vocabulary(tokenizer_path or tokenizer_file()), template)
    )


def _split_long_conversations(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    unsplit_cols = {"part": F.lit(0).cast("long"), "is_whole": F.lit(True)}
    size_flags_df = turns_df.groupBy("conv_id").agg(
        (F.sum("bytes") > part_bytes).alias("is_long")
    )
    oversized_df, oversized_count = materialize_with_metric(
        size_flags_df.where("is_long"), F.count("*")
    )
    if not oversized_count:
        return turns_df.withColumns(unsplit_cols)
    flagged_df = lookup_join(turns_df, oversized_df, ["conv_id"])
    offsets_df = with_exclusive_running_sum(
        flagged_df.where("is_long"), ["conv_id"], _TURN_ORDER, "bytes", "before"
    )
    split_df = offsets_df.withColumns(
        {"part": F.floor(F.col("before") / part_bytes), "is_whole": F.lit(False)}
    )
    return (
        flagged_df.where(F.isnull("is_long"))
        .withColumns(unsplit_cols)
        .unionByName(split_df.drop("before"))
    )
