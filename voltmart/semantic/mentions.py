"""Match names in questions to values in the registration data, tolerating typos and aliases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.operators.joins import lookup_join
from voltmart.operators.ranking import top_per_key
from voltmart.semantic.names import (
    DISTRICT,
    DISTRICT_PREFIX,
    find_name_occurrences,
    count_register_names,
)
from voltmart.semantic.phrases import ATTRIBUTES, COMMON_WORDS, NAME_CUES, TYPE_NAMES
from voltmart.semantic.wording import word_list, normalise_text
from voltmart.sources.inputs import create_literal_df
from voltmart.sources.scratch import materialize

# In shorter words, a typo tends to produce another valid word.
MIN_TYPO_WORD_LENGTH = 4
# Too ambiguous to match without context: a small number, a year, or at most two characters.
_AMBIGUOUS_NAME_PATTERN = r"^(?:[0-9]{1,4}|.{0,2})$"


def with_mentions(wordings: DataFrame, cells: DataFrame) -> DataFrame:
    """Add the stored ``names`` that each distinct ``wording`` mentions, and its ``skeleton``.

    The skeleton is the wording with each name replaced by a token holding its attribute and mention indexes.
    ``cells`` holds the attributes with a ``row_count``. Ambiguous phrases resolve to the most frequent name.
    """
    phrases = materialize(_build_name_phrases(cells))
    wordings = wordings.withColumn("text_id", F.md5("wording"))
    matches = find_name_occurrences(
        materialize(_correct_typos(wordings, phrases)), phrases
    )
    sorted_mentions = F.sort_array(
        F.collect_list(F.struct("first_word", "word_count", "attribute", "name"))
    )
    annotated = wordings.join(
        matches.groupBy("text_id").agg(sorted_mentions.alias("mentions")),
        "text_id",
        "left",
    )

    def replace_mention(words: Column, index: Column) -> Column:
        mention = F.col("mentions")[index]
        start = mention["first_word"].cast("int")
        end = (mention["first_word"] + mention["word_count"]).cast("int")
        token = F.format_string(
            "N%d_%d",
            F.array_position(word_list(ATTRIBUTES), mention["attribute"]) - 1,
            index,
        )
        padding = F.array_repeat(F.lit(None), end - start - 1)
        return F.concat(
            F.slice(words, 1, start - 1),
            F.array(token),
            padding,
            F.slice(words, end, F.size(words)),
        )

    skeleton = F.aggregate(
        F.sequence(F.lit(0), F.array_size("mentions") - 1),
        F.split("wording", " "),
        replace_mention,
    )
    new_columns = {
        "names": F.col("mentions.name"),
        "skeleton": F.coalesce(F.array_join(skeleton, " "), "wording"),
    }
    return annotated.withColumns(new_columns).drop("text_id", "mentions")


def _build_name_phrases(cells: DataFrame) -> DataFrame:
    """Build a lookup from each phrase's ``words`` to its most likely ``attribute`` and stored ``name``."""
    name_counts = count_register_names(
        cells, F.col("row_count"), [name for name in ATTRIBUTES if name != "model_year"]
    )
    attribute = F.col("column_name")
    normalised = F.col("plain")
    name_counts = name_counts.withColumn("plain", normalise_text("matched_name")).where(
        normalised != ""
    )

    is_distinctive = ~normalised.rlike(_AMBIGUOUS_NAME_PATTERN) & (
        F.size(F.array_except(F.split(normalised, " "), word_list(COMMON_WORDS))) > 0
    )
    plural = F.when(
        is_distinctive & attribute.isin("make", "model"),
        F.concat(normalised, F.lit("s")),
    )
    cue_phrases = (
        F.when(attribute == name, F.format_string(cue, normalised))
        for name, cues in NAME_CUES.items()
        for cue in cues
    )
    name = F.col("matched_name")
    candidates = name_counts.select(
        F.explode(
            F.array_compact(
                F.array(F.when(is_distinctive, normalised), plural, *cue_phrases)
            )
        ).alias("phrase"),
        attribute.alias("attribute"),
        F.when(attribute == DISTRICT, F.replace(name, F.lit(DISTRICT_PREFIX)))
        .otherwise(name)
        .alias("name"),
        "register_rows",
    )
    type_aliases = [
        (phrase, "ev_type", name, None)
        for name, phrases in TYPE_NAMES.items()
        for phrase in phrases
    ]
    candidates = candidates.union(
        create_literal_df(
            cells.sparkSession, type_aliases, candidates.schema.toNullable().toDDL()
        )
    )
    best_matches = top_per_key(
        candidates,
        ["phrase"],
        [F.desc_nulls_first("register_rows"), "attribute", "name"],
        1,
        "place",
    )
    return best_matches.select(
        F.split("phrase", " ").alias("words"), "attribute", "name"
    )


def _correct_typos(wordings: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each wording's ``words`` with typos in names corrected.

    Handles one deleted, duplicated or transposed letter, or a missing space next to a common word.
    """
    word = F.col("meant")
    common_words = word_list(COMMON_WORDS)

    def hash_typos_at(position: Column) -> Column:
        letter = F.substr(word, position, F.lit(1))
        next_letter = F.substr(word, position + 1, F.lit(1))
        prefix = F.left(word, position - 1)
        suffix = F.substr(word, position + 2)
        edits = (
            next_letter,
            F.concat(letter, letter, next_letter),
            F.concat(next_letter, letter),
        )
        return F.array(*(F.xxhash64(F.concat(prefix, edit, suffix)) for edit in edits))

    is_correctable = (
        (F.length(word) >= MIN_TYPO_WORD_LENGTH)
        & ~word.rlike("[0-9]")
        & ~F.array_contains(common_words, word)
    )
    typo_hashes = F.when(
        is_correctable,
        F.flatten(F.transform(F.sequence(F.lit(1), F.length(word)), hash_typos_at)),
    )
    variant_hashes = F.array_append(
        typo_hashes.otherwise(F.array().cast("array<long>")), F.xxhash64(word)
    )
    variants = (
        phrases.select(F.explode("words").alias("meant"))
        .distinct()
        .withColumn("typed", F.explode(variant_hashes))
    )
    best_match = F.min(F.struct(F.col("typed") != F.xxhash64(word), word))["meant"]
    corrections = variants.groupBy("typed").agg(best_match.alias("meant"))

    words = wordings.select(
        "text_id", F.posexplode(F.split("wording", " ")).alias("at", "word")
    )
    words = words.select(
        "*",
        F.posexplode_outer(_word_variant_hashes(F.col("word"))).alias(
            "choice", "typed"
        ),
    )
    first_match = F.min_by("meant", F.when(F.col("meant").isNotNull(), F.col("choice")))
    corrected = (
        lookup_join(words, corrections, ["typed"])
        .repartition("text_id")
        .groupBy("text_id", "at", "word")
    )
    corrected = corrected.agg(F.coalesce(first_match, "word").alias("meant"))
    ordered_words = F.sort_array(F.collect_list(F.struct("at", "meant")))["meant"]
    return corrected.groupBy("text_id").agg(ordered_words.alias("words"))


def _word_variant_hashes(word: Column) -> Column:
    """Hash the word, then each variant with a common word stripped from one end. Return null for common words."""
    common_words = word_list(COMMON_WORDS)
    length = F.length(word)

    def strip_affix(affix: Column) -> Column:
        stem_length = length - F.length(affix)
        stem = F.when(word.startswith(affix), F.right(word, stem_length)).when(
            word.endswith(affix), F.left(word, stem_length)
        )
        return F.when(stem_length >= MIN_TYPO_WORD_LENGTH, stem)

    variants = F.array_prepend(
        F.array_compact(F.transform(common_words, strip_affix)), word
    )
    return F.when(
        ~F.array_contains(common_words, word),
        F.transform(variants, lambda variant: F.xxhash64(variant)),
    )
