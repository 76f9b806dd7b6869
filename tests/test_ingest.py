"""Tests for ingesting a landing folder into bronze. All malformed files are synthetic."""

import hashlib
import os
from datetime import UTC

import pytest

from tests.samples import day, make_export, write_landing_files, record, values
from voltmart.bronze import ingest
from voltmart.sources import landing

VALID_FILES = {
    "top.json": make_export(record("1")),
    "a/copy [2]+50%.json": make_export(record("1")),
    "a/b/c/d/é*.json": make_export(record("2"), record("3")).replace(", ", ",\n"),
    "_late/.hidden.json": "17",
}
MALFORMED_FILES = {
    "empty.json": "",
    "cut.json": VALID_FILES["top.json"][:-1],
    "latin.json": b'"caf\xe9"',
}
IGNORED_FILES = {
    "upper.JSON": VALID_FILES["top.json"],
    "a/unfinished.json.tmp": VALID_FILES["top.json"],
    "folder.json/notes.csv": "a,b",
}


@pytest.fixture
def folder(tmp_path):
    write_landing_files(
        tmp_path / "landing zone", VALID_FILES | MALFORMED_FILES | IGNORED_FILES
    )
    return tmp_path / "landing zone"


def snapshot_files(folder) -> dict:
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_ingest_loads_valid_files_verbatim_and_rejects_malformed_files(lake, folder):
    original_files = snapshot_files(folder)
    assert ingest.ingest_folder(lake, str(folder), day(1)) == len(
        VALID_FILES | MALFORMED_FILES
    )
    bronze_df = lake.bronze.read()
    assert dict(values(bronze_df, "file_name", "raw_record")) == VALID_FILES
    assert set(values(bronze_df, "file_row_number", "ingested_at", "batch_id")) == {
        (1, day(1), "batch_20260102_000000")
    }
    expected_reasons = {
        "empty.json": "empty file",
        "cut.json": "not valid JSON",
        "latin.json": "not valid JSON",
    }
    assert (
        dict(values(lake.rejected_files.read(), "file_name", "reason"))
        == expected_reasons
    )
    assert snapshot_files(folder) == original_files


def test_incremental_ingest_reads_only_new_and_repaired_files(lake, folder):
    ingest.ingest_folder(lake, str(folder), day(1))
    assert ingest.ingest_folder(lake, str(folder), day(2)) == 0
    write_landing_files(folder, {"new.json": "{}", "cut.json": "{}", "top.json": "{}"})
    assert ingest.ingest_folder(lake, str(folder), day(3)) == 2
    assert values(lake.bronze.appended_since(1), "file_name") == [
        "cut.json",
        "new.json",
    ]


def test_ingest_skips_files_landed_after_cutoff(lake, folder):
    cutoff = day(1).replace(tzinfo=UTC).timestamp()
    for name in snapshot_files(folder):
        os.utime(folder / name, (0, cutoff if name == "top.json" else cutoff + 0.001))
    ingest.ingest_folder(lake, str(folder), day(1), only=ingest.has_landed_by(day(1)))
    assert values(lake.bronze.read(), "file_name") == ["top.json"]


def test_inventory_lists_every_file_with_load_state(lake, folder, monkeypatch):
    monkeypatch.setattr(landing, "ENTRIES_PER_VISIT", 2)
    monkeypatch.setattr(landing, "BYTES_PER_BATCH", 100)
    ingest.ingest_folder(lake, str(folder), day(1))
    states = (
        dict.fromkeys(VALID_FILES, "loaded")
        | dict.fromkeys(MALFORMED_FILES, "pending")
        | dict.fromkeys(IGNORED_FILES, "ignored")
    )
    files = snapshot_files(folder)
    expected = {
        (name, len(data), hashlib.md5(data).hexdigest(), states[name])
        for name, data in files.items()
    }
    inventory_df = ingest.list_landing_files(lake.bronze.read(), str(folder))
    assert (
        set(values(inventory_df, "file_name", "size_bytes", "checksum", "load_state"))
        == expected
    )


def test_preview_skips_malformed_files_until_limit_is_reached(spark, folder):
    write_landing_files(folder, {f"0/{index}.json": "{" for index in range(30)})
    preview_df = ingest.preview_documents(
        landing.list_files(spark, str(folder)), 2, str(folder)
    )
    assert values(preview_df, "file_name", "record_count") == [
        ("_late/.hidden.json", 0),
        ("a/b/c/d/é*.json", 2),
    ]
