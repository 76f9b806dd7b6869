"""Test every CLI command against a small shared lake. All questions are synthetic."""

from uuid import uuid4

import pytest

from tests.samples import (
    BEV,
    PHEV,
    day,
    make_export,
    write_landing_files,
    record,
    values,
)
from voltmart import cli
from voltmart.dashboards.panels import PANELS


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def command(spark, home):
    """Run the daily job, then provide a function that runs a command on subdirectories of ``home`` and returns its output."""

    def run_command(*args, folders=("lake",)):
        output_dir = home / uuid4().hex
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(cli, "build_session", lambda **_: spark)
            cli.main(
                [
                    f"--out={output_dir}",
                    *args,
                    *(f"--{name}={home / name}" for name in folders),
                ]
            )
        return spark.read.parquet(str(output_dir)) if output_dir.exists() else None

    records = [
        record("1"),
        record("1"),
        record("2"),
        record("3", county="Pine", make="volta", ev_type=PHEV),
    ]
    write_landing_files(
        home / "landing", {"a.json": make_export(*records), "notes.txt": "-"}
    )
    summary_df = run_command(
        "daily", "--at=2026-01-01T02:00+02:00", folders=["landing", "lake"]
    )
    assert values(summary_df, "batch_id", "overall_status") == [
        ("batch_20260101_000000", "PASS")
    ]
    return run_command


@pytest.mark.parametrize("name", PANELS)
def test_every_panel_returns_rows_from_lake(command, name):
    assert not command("panel", name).isEmpty()


def test_files_and_preview_inspect_landing_directory(command):
    assert values(command("files", folders=["landing", "lake"]), "load_state") == [
        "ignored",
        "loaded",
    ]
    assert values(
        command("preview", folders=["landing"]), "file_name", "record_count"
    ) == [("a.json", 4)]


def test_data_quality_commands(command):
    assert values(command("quarantine"), "dol_vehicle_id", "reason") == [
        ("1", "same_load")
    ]
    assert values(
        command("reconcile", "--at=2026-01-02"), "run_timestamp", "overall_status"
    ) == [(day(1), "PASS")]
    assert command("alert", "--at=2026-01-02").isEmpty()
    assert command("resume") is None
    assert command("measure", "--at=2026-01-02").count() == 15
    assert values(command("history"), "dol_vehicle_id", "version_no") == [
        ("1", 1),
        ("2", 1),
        ("3", 1),
    ]


def test_ask_resolves_semantic_terms_and_rejects_unsupported_measure(command):
    answer_df = command("ask", "--by", "region", "--where", "brand=tesla", "year=2022")
    assert values(answer_df, "county", "registrations") == [("King", 2)]
    with pytest.raises(SystemExit, match="list price"):
        command("ask", "--measure", "avg_msrp")


def test_sql_command_queries_star_schema(command):
    statement = "SELECT make, count(*) AS n FROM fact_ev_registration JOIN dim_vehicle USING (vehicle_key) GROUP BY 1"
    assert values(command("sql", statement), "make", "n") == [
        ("TESLA", 2),
        ("VOLTA", 1),
    ]


def test_chat_works_without_labelled_questions(command):
    answers_df = command(
        "chat",
        "BEV vs PHEV?",
        "and in Pine?",
        "Tesla market share by county",
        "average range by year",
    )
    assert values(
        answers_df, "question_id", "group_value", "within_value", "measure_value"
    ) == [
        (1, BEV, None, 2),
        (1, PHEV, None, 1),
        (2, PHEV, None, 1),
        (3, "TESLA", "King", 2),
        (4, "2022", None, 200),
    ]


def test_every_suggested_question_gets_natural_language_reply(command):
    replies = command("chat", "--in-words").orderBy("question_id").collect()
    dimensions = [
        "model year",
        "county",
        "ev type",
        "make",
        "cafv eligibility",
        "model year",
    ]
    assert [row.status for row in replies] == ["answered"] * len(dimensions)
    assert [row.reply.split(",")[0].split(" by ")[1] for row in replies] == dimensions


def test_publish_release_and_share_commands(spark, command):
    assert values(command("publish", folders=["lake", "to"]), "registration_total") == [
        3,
        3,
        3,
    ]
    assert values(
        command("release", "--format=orc", folders=["lake", "to"]), "registration_total"
    ) == [3, 3, 3]
    command("share")
    assert values(
        spark.table("voltmart_share.sv_agg_adoption_by_county"), "county"
    ) == ["King", "Pine"]


def test_watch_populates_lake_and_records_metrics(command, home):
    lake_arg = f"--lake={home / 'watched'}"
    command("watch", lake_arg, folders=["landing"])
    assert values(
        command("panel", "headline", lake_arg, folders=[]),
        "total_registrations",
        "top_county",
    ) == [(3, "King")]
    assert command("panel", "recent_results", lake_arg, folders=[]).count() == 9


def test_help_describes_each_predefined_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__ and query.__doc__ in help_text
        for query in cli.discover_queries().values()
    )


def test_runs_predefined_query(command, odd_dir):
    assert command("query", "top_makes", f"--data={odd_dir}", folders=[]).count() == 15
