"""Tests for streaming jobs with late-arriving taps, redelivered files and crash recovery."""

import datetime as dt
import itertools
from pathlib import Path
from shutil import copyfile

import pytest

from tapledger.cli import main
from tapledger.errors import ConfigurationError
from tapledger.plans.cleaning import BUS_FEED
from tapledger.plans.merges import merge_delivery, get_tap_table
from tapledger.sinks.versioned import VersionedTable
from tapledger.streaming.cleaning import build_cleaning_job
from tapledger.streaming.sessions import build_bus_sessions_job
from tapledger.streaming.totals import build_card_balances_job, get_current_balances
from tapledger.streaming.trips import build_trips_job
from tests.building import tap
from tests.comparing import collect_sorted


def at(hours: float) -> dt.datetime:
    return dt.datetime(2026, 3, 2) + dt.timedelta(hours=hours)


def tap_at(line_no: int, hours: float, **overrides) -> dict:
    return tap(line_no, str(at(hours)), **overrides)


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(inbox, folder_of):
    """Return a function that writes one Parquet file per given feed to the inbox."""
    file_ids = itertools.count()

    def write_files(**rows_by_table: list) -> None:
        source_dir = folder_of(**rows_by_table)
        for table in rows_by_table:
            Path(inbox, table).mkdir(parents=True, exist_ok=True)
            copyfile(
                f"{source_dir}/{table}.parquet",
                f"{inbox}/{table}/{next(file_ids)}.parquet",
            )

    return write_files


def test_redelivered_files_are_deduplicated(spark, inbox, deliver, store):
    original_conf = spark.conf.getAll
    for _ in range(2):
        deliver(bus_taps=[tap(1), tap(2, uuid=None)])
        deliver(bus_taps=[tap(1)])
        assert main(["stream", "bus_taps", inbox, store.root]) == 0
    assert collect_sorted(get_tap_table(store, BUS_FEED).read().select("line_no")) == [
        (1,),
        (2,),
    ]
    assert spark.conf.getAll.keys() == original_conf.keys()


def test_replaying_committed_batch_is_idempotent(inbox, deliver, store):
    job = build_card_balances_job(store)
    deliver(bus_taps=[tap_at(1, 9, balance_after_int=300)])
    job.start(inbox).awaitTermination()

    # Simulate a crash between the job's own commit and Spark's checkpoint commit.
    for commit_file in Path(job.result.path, "_checkpoint", "commits").iterdir():
        commit_file.unlink()
    deliver(bus_taps=[tap_at(2, 8, balance_after_int=400), tap_at(3, 10, uuid="id1")])
    job.start(inbox).awaitTermination()
    job.start(inbox).awaitTermination()
    assert collect_sorted(get_current_balances(job.result.read())) == [
        ("0001", 2, 200, 300, at(9))
    ]


def test_late_taps_complete_and_split_trips_across_restart(
    inbox, deliver, store, stop_at
):
    job = build_trips_job(store)

    def run_and_collect_trips() -> list[tuple]:
        job.start(inbox).awaitTermination()
        return collect_sorted(
            job.result.read().select("source", "line_no", "end_line_no")
        )

    deliver(
        shelter_taps=[
            tap_at(1, 23),
            tap_at(2, 29.5),
            tap_at(3, 30.5, gate_in_boo=False),
        ]
    )
    assert run_and_collect_trips() == [("shelter", 1, None), ("shelter", 2, 3)]

    deliver(
        shelter_taps=[
            tap_at(4, 26, gate_in_boo=False),
            tap_at(5, 45, gate_in_boo=False),
        ]
    )
    with stop_at(VersionedTable, "mark", lambda table, *_: table is job.result):
        run_and_collect_trips()
    assert run_and_collect_trips() == [("shelter", 1, 4), ("shelter", 2, 3)]

    deliver(bus_taps=[tap_at(1, 24)])
    assert run_and_collect_trips() == [
        ("bus", 1, None),
        ("shelter", 1, None),
        ("shelter", 2, 3),
    ]


def test_late_tap_merges_sessions_across_midnight(inbox, deliver, store):
    job = build_bus_sessions_job(store)
    deliver(
        bus_taps=[
            tap_at(1, 22),
            tap_at(2, 23),
            tap_at(3, 25),
            tap_at(4, 26.5),
            tap_at(5, 500),
        ]
    )
    job.start(inbox).awaitTermination()
    assert job.result.read().count() == 4
    deliver(bus_taps=[tap_at(6, 24)])
    job.start(inbox).awaitTermination()
    assert collect_sorted(job.result.read().drop("no_body_var_std")) == [
        (at(22), at(25), 4, 400),
        (at(26.5), at(26.5), 1, 100),
        (at(500), at(500), 1, 100),
    ]


def test_stream_rejects_table_written_by_another_job(tables_of, inbox, store):
    merge_delivery(store, BUS_FEED, tables_of(bus_taps=[tap(1)])["bus_taps"])
    with pytest.raises(ConfigurationError):
        build_cleaning_job(store, BUS_FEED).start(inbox)
