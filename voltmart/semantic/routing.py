"""Topic classifier that routes chat questions to analyses, trained on labelled questions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltmart.operators.joins import lookup_join
from voltmart.semantic.wording import count_wordings, normalise_text
from voltmart.sources.scratch import materialize, materialize_with_metric

# Additive smoothing: the pseudocount per term and topic, and the assumed vocabulary size.
SMOOTHING, TERMS_IN_THE_LANGUAGE = 0.05, 2**15
HOLD_OUT_EVERY = 5


def _with_terms(wordings: DataFrame) -> DataFrame:
    """Add ``terms``: each wording's words and character 4-grams. The 4-grams make matching tolerant of typos.

    Terms are deduplicated and digits are ignored, so a pasted table cannot dominate the features.
    """
    tokenised = wordings.withColumn(
        "terms", F.array_distinct(F.regexp_extract_all("wording", F.lit(r"\p{L}+"), 0))
    )
    padded_text = F.concat(F.lit(" "), F.array_join("terms", " "), F.lit(" "))
    return tokenised.withColumn(
        "terms",
        F.array_union(
            "terms", F.regexp_extract_all(padded_text, F.lit("(?=(.{4}))"), 1)
        ),
    )


@dataclass(frozen=True)
class Router:
    """A naive Bayes classifier whose ``model`` is a DataFrame with one row per observed (term, topic) pair.

    Scoring uses a join, so it scales to any number of topics and terms.
    """

    model: DataFrame
    commonest_topic: str | None

    @classmethod
    def train(cls, labelled: DataFrame) -> "Router":
        """Train on all questions with a non-null ``topic``."""
        examples = materialize(
            _with_terms(
                count_wordings(labelled.where(F.col("topic").isNotNull()), "topic")
            )
        )
        topic_aggs = F.sum("count").alias("questions"), F.sum(
            F.col("count") * F.size("terms")
        ).alias("all_terms")
        top_topic_metric = F.min(F.struct(-F.col("questions"), "topic"))
        topic_totals, top_topic = materialize_with_metric(
            examples.groupBy("topic").agg(*topic_aggs), top_topic_metric
        )
        terms = examples.select("topic", "count", F.explode("terms").alias("term"))
        term_counts = terms.groupBy("term", "topic").agg(F.sum("count").alias("count"))
        model = lookup_join(term_counts, topic_totals, ["topic"]).select(
            "term",
            "topic",
            F.log("questions").alias("prior"),
            F.log(
                SMOOTHING / (F.col("all_terms") + SMOOTHING * TERMS_IN_THE_LANGUAGE)
            ).alias("if_unseen"),
            F.log1p(F.col("count") / SMOOTHING).alias("gain"),
        )
        return cls(model, top_topic["topic"] if top_topic else None)

    def route(self, wordings: DataFrame) -> DataFrame:
        """Add ``predicted_topic`` to distinct wordings.

        Picks the most likely topic that shares a term with the wording, falling back to the most frequent topic.
        """
        wordings = wordings.withColumn("digest", F.md5("wording"))
        terms = _with_terms(wordings).select(
            "digest", F.explode_outer("terms").alias("term")
        )
        candidates = lookup_join(terms, self.model, ["term"], "inner").groupBy(
            "digest", "topic", "prior", "if_unseen"
        )
        candidates = candidates.agg(
            F.sum("gain").alias("gain"), F.count("*").alias("shared_terms")
        )
        # Ignore out-of-vocabulary terms, such as new names, which would bias the score towards the smallest topic.
        known_term_count = F.max("shared_terms").over(Window.partitionBy("digest"))
        score = F.round(
            F.col("prior") + known_term_count * F.col("if_unseen") + F.col("gain"), 9
        )
        scored = candidates.withColumn("standing", F.struct(-score, "topic"))
        predictions = scored.groupBy("digest").agg(
            F.min("standing")["topic"].alias("predicted_topic")
        )
        routed = wordings.join(predictions, "digest", "left").drop("digest")
        return routed.withColumn(
            "predicted_topic",
            F.coalesce("predicted_topic", F.lit(self.commonest_topic)),
        )


def row_role() -> Column:
    """Split labelled questions into train and holdout sets by id, so the split stays stable as more arrive."""
    is_held_out = F.col("question_id") % HOLD_OUT_EVERY == 0
    return (
        F.when(F.col("topic").isNull(), "unlabelled")
        .when(is_held_out, "holdout")
        .otherwise("train")
    )


def route_with_holdout(questions: DataFrame) -> DataFrame:
    """Train on the training rows only, and route every question."""
    questions = questions.withColumn("row_role", row_role())
    router = Router.train(questions.where(F.col("row_role") == "train"))
    predictions = router.route(count_wordings(questions).select("wording"))
    routed = lookup_join(
        questions.withColumn("wording", normalise_text("question")),
        predictions,
        ["wording"],
    )
    return routed.select("question_id", "row_role", "predicted_topic", "topic")


def holdout_accuracy(routed: DataFrame) -> DataFrame:
    """Compute holdout accuracy per topic, plus an overall row where ``topic`` is null."""
    return (
        routed.where(F.col("row_role") == "holdout")
        .withColumn("is_correct", F.col("predicted_topic") == F.col("topic"))
        .rollup("topic")
        .agg(
            F.count("*").alias("holdout_rows"),
            F.count_if("is_correct").alias("correct_rows"),
        )
        .withColumn("accuracy", F.col("correct_rows") / F.col("holdout_rows"))
    )
