"""Extract location, vehicle and utility names from the registration data and find them in text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.operators.joins import lookup_join
from voltmart.sources.scratch import materialize

DISTRICT = "legislative_district"
UTILITY = "electric_utility"
DISTRICT_PREFIX = "district "
NAMED_COLUMNS = (
    "county",
    "city",
    "postal_code",
    DISTRICT,
    "census_tract",
    "make",
    "model",
    "ev_type",
    "cafv_eligibility",
    UTILITY,
)


def tokenize(text: Column | str) -> Column:
    """Split text into lowercase tokens of letters and decimal digits."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0),
        lambda word: F.lower(word),
    )


def split_utilities(text: Column) -> Column:
    """Split a pipe-delimited utility string into distinct, trimmed names."""
    return F.array_distinct(
        F.transform(F.split(text, r"\|"), lambda name: F.trim(name))
    )


def count_register_names(
    df: DataFrame, weight: Column, columns: Sequence[str] = NAMED_COLUMNS
) -> DataFrame:
    """Sum ``weight`` as ``register_rows`` for each ``column_name`` and ``matched_name``."""

    def to_struct(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"), F.col(name).cast("string").alias("value")
        )

    values = df.select(
        F.inline(F.array(*map(to_struct, columns))), weight.alias("rows")
    ).dropna(subset=["value"])
    values = values.groupBy("column_name", "value").agg(F.sum("rows").alias("rows"))
    column = F.col("column_name")
    value = F.col("value")
    full_name = F.when(
        column == DISTRICT, F.concat(F.lit(DISTRICT_PREFIX), value)
    ).otherwise(value)
    names = F.when(column == UTILITY, split_utilities(value)).otherwise(
        F.array(full_name)
    )
    exploded = values.withColumn("matched_name", F.explode(names))
    return exploded.groupBy("column_name", "matched_name").agg(
        F.sum("rows").alias("register_rows")
    )


def find_name_occurrences(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Find ``names`` in ``texts`` by their ``words`` arrays, excluding matches nested in a longer match.

    Returns ``text_id``, the 1-based ``first_word``, ``word_count`` and the name's other columns.
    Each word is first joined to the lengths of the names that start with it, and only n-grams of those
    lengths are generated, so neither texts nor names need a length limit.
    """
    keys = {
        "word": F.col("words")[0],
        "phrase": F.array_join("words", " "),
        "word_count": F.size("words").cast("long"),
    }
    names = materialize(
        names.where(F.size("words") > 0).withColumns(keys).drop("words")
    )
    lengths = names.groupBy("word").agg(F.collect_set("word_count").alias("lengths"))
    starts = lookup_join(
        texts.select("text_id", F.posexplode("words").alias("at", "word")),
        lengths,
        ["word"],
        "inner",
    )
    spans = starts.select("text_id", "at", F.explode("lengths").alias("length"))
    spans = spans.groupBy("text_id").agg(
        F.collect_list(F.struct("at", "length")).alias("spans")
    )

    def extract_phrase(span: Column) -> Column:
        phrase = F.array_join(
            F.slice("words", span["at"] + 1, span["length"].cast("int")), " "
        )
        return F.struct(
            (span["at"] + 1).cast("long").alias("first_word"), phrase.alias("phrase")
        )

    valid_spans = F.filter(
        "spans", lambda span: span["at"] + span["length"] <= F.size("words")
    )
    phrases = texts.join(spans, "text_id").select(
        "text_id", F.inline(F.transform(valid_spans, extract_phrase))
    )
    matches = lookup_join(phrases, names.drop("word"), ["phrase"], "inner").drop(
        "phrase"
    )

    end = F.col("first_word") + F.col("word_count")
    window = Window.partitionBy("text_id").orderBy("first_word")
    prev_max_end, max_end = (
        F.max(end).over(window.rangeBetween(Window.unboundedPreceding, bound))
        for bound in (-1, 0)
    )
    is_nested = (F.coalesce(prev_max_end, F.lit(0)) >= end) | (max_end > end)
    return (
        matches.withColumn("is_within", is_nested)
        .where("NOT is_within")
        .drop("is_within")
    )


def link_names(questions: DataFrame, silver: DataFrame) -> DataFrame:
    """Return one row per question, word position and matched name. Duplicate questions are searched once."""
    tokenized = questions.select("question_id", tokenize("question").alias("words"))
    tokenized = tokenized.withColumn("text_id", F.md5(F.array_join("words", " ")))
    texts = materialize(tokenized.select("text_id", "words").distinct())
    matches = find_name_occurrences(
        texts,
        count_register_names(silver, F.lit(1)).withColumn(
            "words", tokenize("matched_name")
        ),
    )
    linked = lookup_join(tokenized.drop("words"), matches, ["text_id"], "inner")
    return linked.select(
        "question_id",
        "first_word",
        "word_count",
        "column_name",
        "matched_name",
        "register_rows",
    )
