"""Parse questions without conversation context. Many share a wording (normalised text), so each is parsed once.

The patterns in :mod:`voltmart.semantic.phrases` are applied in sequence, each consuming the text it matches.
The remaining text shows whether the wording was fully parsed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltmart.semantic import phrases
from voltmart.semantic.model import MODEL
from voltmart.semantic.phrases import ANALYSES, ATTRIBUTES, RANKING_TOPIC
from voltmart.semantic.requests import map_term

NOT_UNDERSTOOD = "not_understood"

# Meaningful symbols to spell out before punctuation is stripped: year-range dashes, comparisons and negations.
_SYMBOL_REPLACEMENTS = {
    r"(?<=\b[0-9]{4})\s*[-–]\s*(?=[0-9]{4}\b)": " to ",
    "[<>≤≥]": " than ",
    r"n['’]t\b|!=": " not ",
}


def normalise_text(text: Column | str) -> Column:
    """Normalise text to lowercase words and numbers separated by single spaces. Null becomes an empty string."""
    normalised = F.lower(F.upper(F.coalesce(text, F.lit(""))))
    for pattern, replacement in _SYMBOL_REPLACEMENTS.items():
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return F.trim(F.regexp_replace(normalised, r"[^\p{L}\p{N}]+", " "))


def count_wordings(questions: DataFrame, *group_cols: str) -> DataFrame:
    """Count questions by ``wording`` and ``group_cols``.

    The result is small but expensive to parse, so it is repartitioned across all cores.
    """
    counts = questions.groupBy(
        normalise_text("question").alias("wording"), *group_cols
    ).count()
    return counts.repartition(questions.sparkSession.sparkContext.defaultParallelism)


def word_list(words: list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def default_group(topic: Column) -> Column:
    return map_term(topic, {name: group for name, (_, group) in ANALYSES.items()})


def decline_struct(status: str, reason: str, *values: Column) -> Column:
    return F.struct(
        F.lit(status).alias("status"), F.format_string(reason, *values).alias("reason")
    )


def parse_wordings(wordings: DataFrame) -> DataFrame:
    """Parse each wording into request fields (null if unspecified), with a ``declined`` struct if it is rejected.

    ``wordings`` must include ``predicted_topic``, ``names`` and ``skeleton``.
    Each attribute's column holds the names to include (``only``) and to exclude (``without``).
    """
    df = wordings.withColumn("rest", F.col("skeleton"))
    df = _consume_pattern(
        df, phrases.IDIOM_PATTERN, keyword_topic=_first_match(phrases.TOPIC_PATTERNS)
    )
    df = _consume_pattern(
        df,
        "|".join(phrases.SCOPE_PATTERNS.values()),
        scope=_first_match(phrases.SCOPE_PATTERNS),
    )
    df = _parse_years(df)
    top_n_text = F.concat(
        *(F.regexp_extract("rest", phrases.TOP_N_PATTERN, group) for group in (1, 2))
    )
    top_n = F.coalesce(map_term(top_n_text, phrases.NUMBERS), top_n_text).try_cast(
        "long"
    )
    df = _consume_pattern(
        df,
        phrases.TOP_N_PATTERN,
        "top",
        top=top_n,
        is_ascending=F.when(_rest_matches(phrases.ASCENDING_PATTERN), True),
    )
    df = _parse_topic(_parse_groupings(_parse_names(df)))
    return df.select(
        "wording",
        (F.col("wording").rlike(phrases.FOLLOW_UP_PATTERN) | F.isnull("topic")).alias(
            "is_follow_up"
        ),
        _decline_reason().alias("declined"),
        F.when(F.col("wording").rlike(phrases.VERSUS_OTHERS_PATTERN), True).alias(
            "shows_others"
        ),
        *("topic", "grouping", "top", "is_ascending", "scope", "years"),
        *(_build_name_filter(attribute).alias(attribute) for attribute in ATTRIBUTES),
        F.array_join(_unknown_words(F.col("other_words")), " ").alias("ignored_words"),
    )


def _rest_matches(pattern: str) -> Column:
    return F.col("rest").rlike(pattern)


def _extract_all(pattern: str, group: int = 0, text: Column | str = "rest") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _first_match(patterns: Mapping[str, str]) -> Column:
    return F.coalesce(
        *(F.when(_rest_matches(pattern), name) for name, pattern in patterns.items())
    )


def _consume_pattern(
    df: DataFrame, pattern: str, replacement: str = "", **columns: Column
) -> DataFrame:
    """Add ``columns`` derived from the unparsed text in ``rest``, then replace the pattern's matches in it."""
    remaining_text = F.trim(
        F.regexp_replace(F.regexp_replace("rest", pattern, replacement), "  +", " ")
    )
    return df.withColumns({**columns, "rest": remaining_text})


def _parse_years(df: DataFrame) -> DataFrame:
    """Parse the year range, if any, into ``years``. Standalone years become ``model_year`` name tokens."""

    def extract_years(pattern: str, offset: int) -> Column:
        return F.transform(
            _extract_all(pattern, 1), lambda year: year.cast("long") + offset
        )

    df = df.withColumns(
        dict.fromkeys(("firsts", "lasts"), F.array().cast("array<long>"))
    )
    for name, patterns, replacement in (
        ("firsts", phrases.START_YEAR_PATTERNS, "FIRST"),
        ("lasts", phrases.END_YEAR_PATTERNS, ""),
    ):
        for pattern, offset in patterns.items():
            df = _consume_pattern(
                df,
                pattern,
                replacement,
                **{name: F.concat(name, extract_years(pattern, offset))},
            )
    year_range = F.struct(
        F.get("firsts", 0).alias("first"), F.get("lasts", 0).alias("last")
    )
    df = _consume_pattern(
        df, "FIRST", years=F.when(F.size("firsts") + F.size("lasts") > 0, year_range)
    )
    return _consume_pattern(
        df, phrases.SINGLE_YEAR_PATTERN, f"N{ATTRIBUTES.index('model_year')}_$1"
    )


def _attribute_at(number: Column) -> Column:
    return F.get(word_list(ATTRIBUTES), number.cast("int"))


def _parse_names(df: DataFrame) -> DataFrame:
    """Extract the names to include (``wanted``) and to exclude (``unwanted``).

    Also adds the attributes being ``compared`` and the candidate name words (``meant_as_names``).
    """

    def resolve_token(token: Column) -> Column:
        attribute_index, number = (
            F.regexp_extract(token, phrases.NAME, group) for group in (1, 2)
        )
        name = F.when(_attribute_at(attribute_index) == "model_year", number).otherwise(
            F.get("names", number.cast("int"))
        )
        return F.struct(
            _attribute_at(attribute_index).alias("attribute"), name.alias("name")
        )

    df = _consume_pattern(
        df,
        phrases.EXCLUDED_NAMES_PATTERN,
        unwanted=F.transform(
            _extract_all(
                phrases.NAME,
                text=F.array_join(_extract_all(phrases.EXCLUDED_NAMES_PATTERN), " "),
            ),
            resolve_token,
        ),
        compared=F.transform(
            _extract_all(phrases.COMPARISON_PATTERN, 1), _attribute_at
        ),
        meant_as_names=F.concat(
            *(_extract_all(pattern, 1) for pattern in phrases.NAME_CANDIDATE_PATTERNS)
        ),
    )
    return df.withColumn(
        "wanted", F.transform(_extract_all(phrases.NAME), resolve_token)
    )


def _parse_groupings(df: DataFrame) -> DataFrame:
    """Parse group-by attributes ("by city", "where") into ``by`` and ranking ones ("which cities") into ``ranked``."""
    group_by_text = F.replace(
        F.array_join(_extract_all(phrases.GROUP_BY_PATTERN), " "),
        F.lit("where"),
        F.lit("county"),
    )
    group_by_attrs = F.transform(
        _extract_all(phrases.TERM, text=group_by_text),
        lambda term: map_term(term, phrases.TERMS),
    )
    df = _consume_pattern(
        df,
        phrases.GROUP_BY_PATTERN,
        by=F.array_union(F.col("compared"), group_by_attrs),
    )
    ranking_attrs = F.transform(
        _extract_all(phrases.RANKING_PATTERN, 1),
        lambda term: map_term(term, phrases.TERMS),
    )
    df = _consume_pattern(df, phrases.RANKING_PATTERN, ranked=ranking_attrs)
    has_grouping = F.size("ranked") + F.size("by") > 0
    return df.withColumn("grouping", F.when(has_grouping, F.struct("ranked", "by")))


def _parse_topic(df: DataFrame) -> DataFrame:
    """Use the predicted topic unless a keyword overrides it or the wording only filters, counts or ranks."""
    other_words = F.array_except(
        _extract_all(r"(?<!\S)\p{Ll}+(?!\S)|\p{Lo}+"), word_list(phrases.FILTER_WORDS)
    )
    df = df.withColumn("other_words", other_words)
    predicted = F.col("predicted_topic")
    is_ranked = F.size("ranked") > 0
    ev_type_count = F.size(_names_for_attribute("wanted", "ev_type"))
    is_count_only = (
        F.size(F.array_except("other_words", word_list(phrases.COUNTING_WORDS))) == 0
    )
    topic = (
        F.when(F.col("keyword_topic").isNotNull(), F.col("keyword_topic"))
        .when((F.size("other_words") == 0) & ~is_ranked, None)
        .when(
            _rest_matches(phrases.SHARE_PATTERN)
            & (F.size(_names_for_attribute("wanted", "make")) > 0),
            "make_share",
        )
        .when(
            (ev_type_count > 1)
            | (_rest_matches(phrases.SHARE_PATTERN) & (ev_type_count > 0)),
            "type_split",
        )
        .when(
            F.array_contains(F.concat("ranked", "by"), default_group(predicted)),
            predicted,
        )
        .when(is_count_only | is_ranked, RANKING_TOPIC)
        .otherwise(predicted)
    )
    return df.withColumn("topic", topic)


def _names_for_attribute(column: str, attribute: str) -> Column:
    return F.sort_array(
        F.array_distinct(
            F.filter(column, lambda entry: entry["attribute"] == attribute)["name"]
        )
    )


def _build_name_filter(attribute: str) -> Column:
    included = _names_for_attribute("wanted", attribute)
    excluded = _names_for_attribute("unwanted", attribute)
    if attribute == "ev_type":
        # "BEV vs PHEV" requests the full breakdown, so later turns must not inherit it as a filter.
        included = F.when(F.col("topic") == "type_split", F.array()).otherwise(included)
    return F.when(
        F.size(included) + F.size(excluded) > 0,
        F.struct(included.alias("only"), excluded.alias("without")),
    )


def _unknown_words(words: Column) -> Column:
    """Filter out common words, their single-edit typos and concatenations of two common words."""
    common_words = word_list(phrases.COMMON_WORDS)

    def is_typo(word: Column) -> Column:
        def is_fuzzy_match(known_word: Column) -> Column:
            is_concatenation = word.startswith(known_word) & F.array_contains(
                common_words, F.substr(word, F.length(known_word) + 1)
            )
            return is_concatenation | (
                (F.length(known_word) > 1) & (F.levenshtein(known_word, word, 1) >= 0)
            )

        return F.exists(common_words, is_fuzzy_match)

    return F.filter(F.array_except(words, common_words), lambda word: ~is_typo(word))


def _decline_reason() -> Column:
    topic = F.col("topic")
    unknown_name = F.get(_unknown_words(F.col("meant_as_names")), 0)
    unused_qualifier = F.get(_extract_all(phrases.UNUSED_QUALIFIER_PATTERN), 0)
    unused_qualifier = F.coalesce(
        unused_qualifier,
        F.when(
            topic != "eligibility",
            F.get(_extract_all(phrases.TOPIC_PATTERNS["eligibility"]), 0),
        ),
    )
    is_invalid_range = (F.greatest(F.size("firsts"), F.size("lasts")) > 1) | (
        F.col("years.first") > F.col("years.last")
    )
    return (
        F.when(
            F.col("wording") == "",
            decline_struct(NOT_UNDERSTOOD, "the question has no words"),
        )
        .when(
            _rest_matches(phrases.PRICE_PATTERN),
            decline_struct("refused", MODEL.forbidden_measures["avg_msrp"]),
        )
        .when(
            ~topic.isin(list(ANALYSES)),
            decline_struct(
                "off_topic", "the question is not about the register's figures"
            ),
        )
        .when(
            unknown_name.isNotNull(),
            decline_struct(
                NOT_UNDERSTOOD, 'the register has no name "%s"', unknown_name
            ),
        )
        .when(
            unused_qualifier.isNotNull(),
            decline_struct(
                NOT_UNDERSTOOD, 'no filter can be made of "%s" here', unused_qualifier
            ),
        )
        .when(
            is_invalid_range,
            decline_struct(NOT_UNDERSTOOD, "the years are not one span"),
        )
    )
