"""Tests for routing and answering free-text questions. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.samples import (
    BEV,
    ELIGIBLE,
    PHEV,
    UNRESEARCHED,
    day,
    make_dataframe,
    make_registration,
    values,
)
from voltmart.semantic import chat, routing
from voltmart.semantic.names import link_names
from voltmart.semantic.registers import StarRegister
from voltmart.sources.inputs import read_table

PHRASES_BY_INTENT = {
    "growth": ["how fast are registrations growing", "yearly growth in percent"],
    "top_counties": ["which counties lead", "rank the biggest counties"],
    "type_split": ["split by powertrain", "battery against hybrid"],
    "make_share": ["market share of the brand", "which share does the make hold"],
    "eligibility": ["how many qualify for the incentive", "tax break status"],
    "range": ["average range on a charge", "how far do they go in miles"],
    "other": ["why is this page slow", "thanks and goodbye"],
}

LONG_NAME = (
    "Far Side of the Llanfairpwllgwyngyllgogerychwyrndrobwllllantysiliogogogoch River"
)
VOLTAR = {
    "make": "VOLTAR MOTORS",
    "model": "O'HARE",
    "ev_type": PHEV,
    "electric_range": 50,
}
BAY_LOCATION = {
    "county": "Pine Sound",
    "city": "Bay",
    "postal_code": "98002",
    "electric_utility": "NORTH LIGHT | TIDE POWER",
}

REGISTRATIONS = [
    *(make_registration(f"a{i}", model_year=2021) for i in range(2)),
    *(
        make_registration(f"b{i}", model_year=2022, electric_range=300)
        for i in range(3)
    ),
    make_registration(
        "c",
        model_year=2022,
        cafv_eligibility=UNRESEARCHED,
        electric_range=0,
        county="Pine Sound",
    ),
    *[make_registration("d", **VOLTAR, **BAY_LOCATION, legislative_district=12)] * 3,
    make_registration("e", state="OR", county=LONG_NAME),
    make_registration(
        None, county="KING", make=None, model_year=None, cafv_eligibility=None
    ),
]

# Turns of a single conversation, as (question, expected status, expected answer).
TURNS = [
    ("and in King?", "not_understood", {}),
    ("Which counties lead?", "answered", {"King": 5, "Pine Sound": 4, "KING": 0}),
    ("only the top 1", "answered", {"King": 5}),
    ("Yearly growth in percent 🙂", "answered", {"2021": 2, "2022": 7, None: 0}),
    ("what about pine sound", "answered", {"2022": 4}),
    ("What does a Tesla cost?", "refused", {}),
    (None, "not_understood", {}),
    ("just hybrids", "answered", {"2022": 3}),
    ("and in 2019?", "no_data", {}),
    ("split by powertrain, all states", "answered", {BEV: 7, PHEV: 3}),
    ("why is this page slow", "off_topic", {}),
    ("market share of the brand Votlar Motors", "answered", {"VOLTAR MOTORS": 3}),
    (
        "which share does Tesla hold per county?",
        "answered",
        {("TESLA", "King"): 5, ("TESLA", "Pine Sound"): 1},
    ),
    (
        "average range since 2022" + "\n7\t12" * 2000 + " for tesla",
        "answered",
        {"2022": 300},
    ),
    ("and by town?", "answered", {"Alder": 300}),
    (
        "how many qualify for the incentive in Pine Sound",
        "answered",
        {ELIGIBLE: 3, UNRESEARCHED: 1},
    ),
    ("split those by powertrain", "answered", {BEV: 1, PHEV: 3}),
    ("and now battery against hybrid", "answered", {BEV: 6, PHEV: 3}),
    (
        "market share of Voltar Motors compared to the others",
        "answered",
        {"TESLA": 6, "VOLTAR MOTORS": 3, None: 0},
    ),
]

# Standalone questions mapped to a hand-computed answer or a substring of the expected rejection reason.
SINGLE_TURN_CASES = {
    "BEV vs PHEV excluding Tesla": {BEV: 0, PHEV: 3},
    "BEV vs PHEV outside King": {BEV: 1, PHEV: 3},
    "BEV vs PHEV excluding Voltar Motors in Pine Sound": {BEV: 1},
    "BEV vs PHEV for cars that aren't in King or Pine Sound": {BEV: 0},
    "BEV vs PHEV before 2022": {BEV: 2},
    "BEV vs PHEV after 2021": {BEV: 4, PHEV: 3},
    "BEV vs PHEV 2019-2021": {BEV: 2},
    "BEV vs PHEV between 2021 and 2023": {BEV: 6, PHEV: 3},
    "BEV vs PHEV in 2021 and 2023": {BEV: 2},
    "BEV vs PHEV inKing for myreport": {BEV: 5},
    "BEV vs PHEV in Bay": {PHEV: 3},
    "BEV vs PHEV in 98002": {PHEV: 3},
    "BEV vs PHEV in district 12": {PHEV: 3},
    "BEV vs PHEV for Tide Power": {PHEV: 3},
    "BEV vs PHEV for North Light": {BEV: 6, PHEV: 3},
    "BEV vs PHEV in King and Pine Sound": {BEV: 6, PHEV: 3},
    "BEV vs PHEV for out of state vehicles": {BEV: 1},
    "BEV vs PHEV in OR": {BEV: 1},
    f"BEV vs PHEV in {LONG_NAME.replace('drobw', 'dorbw')}, all states": {BEV: 1},
    "BEV vs PHEV by city": {(BEV, "Alder"): 6, (PHEV, "Bay"): 3},
    "Average range of the O'Hare": {"2022": 50},
    "Quick one, average range of Teslas": {"2021": 200, "2022": 300},
    "Average range of Tesla vs Voltar Motors": {"TESLA": 260, "VOLTAR MOTORS": 50},
    "Average range of the model ONE by county": {"King": 260},
    "Market share of Tesla and Voltar Motors": {"TESLA": 6, "VOLTAR MOTORS": 3},
    "Which two counties have the fewest EVs?": {"KING": 0, "Pine Sound": 4},
    "Top two counties": {"King": 5, "Pine Sound": 4},
    "Which cities have the most EVs?": {"Alder": 6, "Bay": 3},
    "Which counties have the most hybrids?": {"Pine Sound": 3},
    "Which utilities serve the most EVs?": {
        "NORTH LIGHT": 6,
        "NORTH LIGHT | TIDE POWER": 3,
    },
    "Top 1 make per county since 2021": {
        ("TESLA", "King"): 5,
        ("VOLTAR MOTORS", "Pine Sound"): 3,
    },
    "Did 2022 beat the year before?": {"2022": 7},
    "BEV vs PHEV in Narnia": "narnia",
    "Market share of Tesla and Zorblax": "zorblax",
    "Which counties have more than 100 EVs?": "than",
    "BEV vs PHEV last year": "last year",
    "BEV vs PHEV before 2015 or after 2020": "span",
    "Average range of eligible vehicles": "eligible",
    "BEV vs PHEV by city and make": "two groupings",
    "Top 3 counties by growth": "ranked",
}


def question(question_id, text, topic=None, conversation=0):
    turn = {
        "question_id": question_id,
        "conversation_id": conversation,
        "asked_at": day(0),
    }
    return turn | {"question": text, "topic": topic}


def make_labelled_questions(count):
    """Generate labelled questions with one character dropped from each and a small amount of label noise."""
    rng, rows = random.Random(4), []
    for question_id in range(count):
        topic = rng.choice(["range", *PHRASES_BY_INTENT])
        text = rng.choice(PHRASES_BY_INTENT[topic])
        typo_index = rng.randrange(len(text))
        rows.append(
            question(
                question_id,
                text[:typo_index] + text[typo_index + 1 :],
                "other" if rng.random() < 0.03 else topic,
            )
        )
    return rows


@pytest.fixture(scope="module")
def chat_inputs(spark):
    router = chat.train_router(
        spark, make_dataframe(spark, "analyst_questions", make_labelled_questions(200))
    )
    turns = [question(i, text) for i, (text, _, _) in enumerate(TURNS)]
    turns += [
        question(i, text, conversation=i)
        for i, text in enumerate(["just hybrids", *SINGLE_TURN_CASES], 99)
    ]
    star = StarRegister.of_silver(
        make_dataframe(spark, "ev_registrations", REGISTRATIONS)
    )
    return make_dataframe(spark, "analyst_questions", turns[::-1]), router, star


@pytest.fixture(scope="module")
def answers(chat_inputs):
    rows_by_question = defaultdict(list)
    for row in chat.answer_questions(*chat_inputs).collect():
        rows_by_question[row.question_id].append(row)
    return rows_by_question


def get_measures_by_group(rows):
    return {
        (
            (r.group_value, r.within_value) if r.within_value else r.group_value
        ): r.measure_value
        for r in rows
    }


@pytest.mark.parametrize("number", range(len(TURNS)))
def test_each_turn_returns_expected_status_and_answer(answers, number):
    _, status, expected_measures = TURNS[number]
    assert [row.status for row in answers[number]] == [status] * max(
        len(expected_measures), 1
    )
    assert (
        get_measures_by_group(
            row for row in answers[number] if row.status == "answered"
        )
        == expected_measures
    )


@pytest.mark.parametrize(("number", "text"), list(enumerate(SINGLE_TURN_CASES, 100)))
def test_single_turn_question_is_answered_correctly_or_rejected_with_reason(
    answers, number, text
):
    first_row = answers[number][0]
    if isinstance(SINGLE_TURN_CASES[text], str):
        assert (
            first_row.status == "not_understood"
            and SINGLE_TURN_CASES[text] in first_row.reason
        ), first_row.reading
    else:
        assert get_measures_by_group(answers[number]) == SINGLE_TURN_CASES[text], (
            first_row.reason or first_row.reading
        )


def test_answers_include_growth_rank_and_share(answers):
    assert {row.group_value: row.growth_pct for row in answers[3]} == {
        "2021": None,
        "2022": 250.0,
        None: None,
    }
    assert [(row.group_rank, row.share_pct) for row in answers[11]] == [
        (2, pytest.approx(100 / 3))
    ]
    assert {row.within_value: row.share_pct for row in answers[12]} == {
        "King": 100.0,
        "Pine Sound": 25.0,
    }
    assert [(row.rank_limit, row.group_count) for row in answers[2]] == [(1, 3)]


def test_reply_sql_reproduces_answer(spark, chat_inputs, answers):
    make_dataframe(spark, "ev_registrations", REGISTRATIONS).coalesce(
        1
    ).createOrReplaceTempView("ev_registrations")
    replies = {
        row.question_id: row for row in chat.reply_to_questions(*chat_inputs).collect()
    }
    assert replies.keys() == answers.keys()
    for question_id, reply in replies.items():
        rows = [row for row in answers[question_id] if row.status == "answered"]
        assert (reply.status, reply.answer_rows) == (
            answers[question_id][0].status,
            len(rows),
        )
        if reason := answers[question_id][0].reason:
            assert reason in reply.reply and reply.query is None
        else:
            expected = {
                (row.group_value, row.within_value, row.measure_value, row.group_rank)
                for row in rows
            }
            assert (
                set(map(tuple, spark.sql(reply.query).collect())) == expected
            ), reply.query
    assert (
        replies[2].reply
        == "Registrations by county, in WA, ranks 1 to 1. King: 5 (rank 1 of 3, 55.6%)."
    )


def test_ranking_includes_all_groups(spark):
    rows = [
        make_registration(f"{city}-{i}", city=f"Town {city}")
        for city in range(30)
        for i in range(city + 1)
    ]
    star = StarRegister.of_silver(make_dataframe(spark, "ev_registrations", rows))
    questions_df = chat.build_conversation(
        spark, ["Which counties have the most registrations?", "and by city?"], day(0)
    )
    ranking_df = chat.answer_questions(
        questions_df, chat.train_router(spark), star
    ).where("question_id = 2")
    assert set(values(ranking_df, "group_rank", "rank_limit")) == {
        (rank, None) for rank in range(1, 31)
    }


def test_names_are_linked_unless_contained_in_longer_match(spark):
    silver_rows = [
        *REGISTRATIONS,
        make_registration(
            "f", city="Pine", model="Sound Bay", electric_utility="KING|KING | "
        ),
    ]
    questions = [
        question(1, "pine-sound BAY, King; District 12"),
        question(2, None),
        question(3, f"{LONG_NAME}!"),
    ]
    links_df = link_names(
        make_dataframe(spark, "analyst_questions", questions),
        make_dataframe(spark, "ev_registrations", silver_rows),
    )
    assert values(links_df, *links_df.columns) == [
        (1, 1, 2, "county", "Pine Sound", 4),
        (1, 2, 2, "model", "Sound Bay", 1),
        (1, 4, 1, "county", "KING", 1),
        (1, 4, 1, "county", "King", 6),
        (1, 4, 1, "electric_utility", "KING", 1),
        (1, 5, 2, "legislative_district", "district 12", 3),
        (3, 1, 6, "county", LONG_NAME, 1),
    ]


def test_routing_supports_many_topics(spark):
    topics = ["".join(letters) * 2 for letters in product("abcdefg", repeat=3)][:300]
    rows = [
        question(5 * i + split_offset, topic, topic)
        for i, topic in enumerate(topics)
        for split_offset in (0, 1)
    ]
    routed_df = routing.route_with_holdout(
        make_dataframe(spark, "analyst_questions", rows)
    )
    assert (
        values(
            routed_df.where("row_role = 'holdout' AND predicted_topic = topic"), "topic"
        )
        == topics
    )


def test_context_does_not_leak_across_conversations(answers):
    assert [row.status for row in answers[99]] == ["not_understood"]


def test_routing_is_accurate_without_holdout_leakage(spark):
    edge_cases = [
        question(1001, None),
        question(1002, "  "),
        question(1003, " TAX BREAK "),
        question(1004, "tax break"),
    ]
    questions_df = make_dataframe(
        spark, "analyst_questions", make_labelled_questions(700) + edge_cases
    )
    routed_df = routing.route_with_holdout(questions_df)
    assert (
        dict(values(routing.holdout_accuracy(routed_df), "topic", "accuracy"))[None]
        >= 0.9
    )
    predictions = dict(values(routed_df, "question_id", "predicted_topic"))
    assert [predictions[question_id] for question_id in range(1001, 1005)] == [
        "range",
        "range",
        "eligibility",
        "eligibility",
    ]

    corrupted_df = questions_df.withColumn(
        "topic",
        F.when(routing.row_role() == "holdout", "leak").otherwise(F.col("topic")),
    )
    assert_same_rows(
        routing.route_with_holdout(corrupted_df).drop("topic"), routed_df.drop("topic")
    )


def test_routing_is_accurate_on_sample_data(spark, sample_dir):
    routed_df = routing.route_with_holdout(
        read_table(spark, sample_dir, "analyst_questions")
    )
    assert (
        dict(values(routing.holdout_accuracy(routed_df), "topic", "accuracy"))[None]
        >= 0.9
    )


@pytest.mark.parametrize(
    ("topics", "expected"), [([], None), (["b"], "b"), (["b", "a"], "a")]
)
def test_blank_question_falls_back_to_most_frequent_topic_or_null(
    spark, topics, expected
):
    rows = [
        question(question_id, "words", topic)
        for question_id, topic in enumerate(topics, 1)
    ] + [question(9, "")]
    routed_df = routing.route_with_holdout(
        make_dataframe(spark, "analyst_questions", rows)
    )
    assert dict(values(routed_df, "question_id", "predicted_topic"))[9] == expected
