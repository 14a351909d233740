"""Test that a merge shuffles rows near the changed keys rather than entire date partitions."""

from __future__ import annotations

from pathlib import Path

import pytest

from gapsignals.sources import footprint
from gapsignals.sources import table as storage
from gapsignals.sources.schemas import DATED_BRONZE
from tests.compare import assert_same_rows
from tests.market import make_bar, make_bronze_df

STORED = [
    make_bar(f"2026-01-0{day}", 1, symbol=f"S{n}")
    for n in range(1000)
    for day in (5, 6)
]
STORED += [
    make_bar("2026-01-05", 2, symbol=None),
    make_bar("2026-01-05 10:00", 2, symbol="S0"),
] * 2
CHANGES = [
    make_bar("2026-01-05", 3, symbol="S0"),
    make_bar("2026-01-06", 4, symbol="NEW"),
]


def count_shuffled_rows(spark, job_group):
    """Return the total number of shuffle records written by a job group."""
    sc = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Long-running sessions evict skipped stages from the status store; those wrote no records.
    executed_ids = [
        s.stageId
        for s in map(tracker.getStageInfo, stage_ids)
        if s and s.numCompletedTasks
    ]
    assert executed_ids
    return sum(
        sc.statusStore().lastStageAttempt(s).shuffleWriteRecords() for s in executed_ids
    )


def create_merged_table(spark, path):
    """Create a table and merge `CHANGES` into it, using its path as the merge's job group ID."""
    table = storage.Table(spark, str(path), DATED_BRONZE)
    table.replace(make_bronze_df(spark, STORED[0], *STORED))
    spark.sparkContext.setJobGroup(table.path, "merge")
    try:
        assert_same_rows(
            table.merge(make_bronze_df(spark, *CHANGES)),
            make_bronze_df(spark, *CHANGES),
        )
    finally:
        spark._jsc.clearJobGroup()
    assert_same_rows(table.read(), make_bronze_df(spark, *STORED[1:], *CHANGES))
    return table


@pytest.fixture
def session(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_small_files_are_compacted_in_one_shuffle(session, tmp_path):
    table = create_merged_table(session, tmp_path)
    assert len(STORED) < count_shuffled_rows(session, table.path) < 1.05 * len(STORED)
    assert len(list(Path(table.path).glob("day=*/*/*.parquet"))) == 2


def test_unaffected_rows_in_large_files_are_not_shuffled(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "SMALL_FILE_BYTES", 1000)
    table = create_merged_table(session, tmp_path)
    assert count_shuffled_rows(session, table.path) < 0.05 * len(STORED)


def test_merge_falls_back_to_shuffle_above_broadcast_limit(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "SMALL_FILE_BYTES", 1000)
    monkeypatch.setattr(footprint, "MAX_BROADCAST_BYTES", 0)
    table = create_merged_table(session, tmp_path)
    assert count_shuffled_rows(session, table.path) > len(STORED)
