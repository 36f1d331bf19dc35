"""Tests for streaming jobs with late data, duplicate rows, restarts and mid-batch failures."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from deskferry import Setup
from deskferry.streaming.capture import ChangeValidation, JobMirror, NewNotes
from deskferry.streaming.issues import IssueMigration
from deskferry.streaming.monitors import ChangeRates, StatusTransitions
from tests.desks import make_small_dataset
from tests.helpers import assert_rows_equal, write_rows

VALID_KEYS = dict.fromkeys(
    [
        "query_type_id",
        "sweep_id",
        "status_id",
        "severity_id",
        "logger_id",
        "assignee_id",
    ],
    1,
)


def make_timestamp(hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 3, 9, hour, minute)


def make_change(
    change_id: int, job_id: int, changed_at: datetime, op: str = "update", **overrides
) -> dict:
    return (
        {"change_id": change_id, "job_id": job_id, "changed_at": changed_at, "op": op}
        | VALID_KEYS
        | overrides
    )


@pytest.fixture
def deliver(spark, small, tmp_path):
    """Return a function that runs a streaming job over a sequence of micro-batches.

    The last batch fails after writing its output but before Spark commits it, and is replayed on restart.
    """
    setup = Setup(small, output=str(tmp_path / "output"))
    feed_dir = tmp_path / "feed"

    def run_to_completion(job_cls):
        job = job_cls(spark, setup)
        job.start(job.read_feed(str(feed_dir))).awaitTermination()
        return job

    def run_batches(job_cls, *batches):
        class FailingJob(job_cls):
            def process(self, batch, batch_id):
                super().process(batch, batch_id)
                raise ConnectionError("lost before the commit")

        for batch_number, rows in enumerate(batches, 1):
            write_rows(feed_dir / f"{batch_number}.parquet", job_cls.feed_table, rows)
            if batch_number < len(batches):
                run_to_completion(job_cls)
        with pytest.raises(StreamingQueryException, match="lost before the commit"):
            run_to_completion(FailingJob)
        return run_to_completion(job_cls)

    return run_batches


def test_issue_ids_stay_contiguous_across_batches_including_one_without_issues(deliver):
    job_rows = make_small_dataset()["job"]
    job = deliver(IssueMigration, job_rows[3:6], job_rows[6:], job_rows[:3])
    expected_issues = [
        (issue_id, job_id, 2 * issue_id - 1, 2 * issue_id)
        for issue_id, job_id in enumerate([6, 4, 5, 1, 2, 3], 1)
    ]
    assert_rows_equal(
        job.result().select("id", "job_id", "lft", "rgt"), expected_issues
    )
    assert_rows_equal(
        job.journals.read().select("journalized_id", "notes"),
        [(2, "Asked"), (4, "Fixed"), (6, "Partial")],
    )


def test_stale_change_does_not_overwrite_newer_row_or_undo_delete(deliver):
    first_batch = [
        make_change(1, 1, make_timestamp(5), topic="new"),
        make_change(2, 2, make_timestamp(5), "delete", topic="x"),
        make_change(3, 3, make_timestamp(5), topic="a"),
    ]
    late_batch = [
        make_change(4, 1, make_timestamp(4), topic="old"),
        make_change(5, 2, make_timestamp(4), topic="old"),
        make_change(6, 3, make_timestamp(5)),
        first_batch[2],
    ]
    mirror_df = (
        deliver(JobMirror, first_batch, late_batch)
        .result()
        .select("job_id", "change_id", "deleted", "topic")
    )
    assert_rows_equal(
        mirror_df, [(1, 1, False, "new"), (2, 2, True, None), (3, 6, False, None)]
    )


def test_note_is_attributed_to_earliest_change(deliver):
    first_batch = [
        make_change(1, 1, make_timestamp(5), resolution="Fixed"),
        make_change(2, 1, make_timestamp(5), resolution="Fixed again"),
        make_change(3, 99, make_timestamp(5), resolution=" "),
        make_change(4, 2, make_timestamp(5), resolution=""),
    ]
    late_batch = [
        make_change(5, 1, make_timestamp(4), resolution="Fixed again", logger_id=None),
        make_change(6, 99, make_timestamp(6), resolution=" "),
        make_change(7, 2, make_timestamp(6), "delete", resolution="gone"),
    ]
    assert_rows_equal(
        deliver(NewNotes, first_batch, late_batch).result(),
        [
            (5, 1, None, "Fixed again", make_timestamp(4)),
            (3, 99, 1, " ", make_timestamp(5)),
        ],
    )


def test_each_change_is_accepted_or_quarantined_exactly_once(deliver):
    valid_change = make_change(1, 1, make_timestamp(1))
    invalid_change = make_change(2, 1, make_timestamp(1), sweep_id=99, assignee_id=None)
    job = deliver(
        ChangeValidation,
        [valid_change, invalid_change, invalid_change],
        [
            valid_change,
            invalid_change,
            make_change(3, 2, make_timestamp(1), "delete", sweep_id=None),
        ],
    )
    assert_rows_equal(job.result(), [(2, 1, "sweep_id:unknown,assignee_id:null")])
    assert_rows_equal(job.passed.read().select("change_id"), [(1,), (3,)])


def test_change_rates_count_late_changes_in_their_event_time_window(deliver):
    first_batch = [
        make_change(1, 1, make_timestamp(2, 59), "insert"),
        make_change(2, 1, make_timestamp(3)),
        make_change(2, 1, make_timestamp(3)),
    ]
    late_batch = [
        first_batch[0],
        make_change(3, 1, make_timestamp(2)),
        make_change(4, 2, make_timestamp(2, 30), "delete"),
        make_change(5, 2, make_timestamp(2), "merge"),
    ]
    assert_rows_equal(
        deliver(ChangeRates, first_batch, late_batch).result(),
        [(make_timestamp(2), 4, 1, 1, 1, 2), (make_timestamp(3), 1, 0, 1, 0, 1)],
    )


def test_late_change_splits_existing_status_transition(deliver):
    # In the snapshot, job 5 has status 1.
    first_batch = [
        make_change(1, 5, make_timestamp(5), status_id=3),
        make_change(2, 99, make_timestamp(1), status_id=2),
        make_change(3, 99, make_timestamp(2), status_id=3),
    ]
    late_batch = [
        first_batch[0],
        make_change(4, 5, make_timestamp(4), status_id=2),
        make_change(5, 5, make_timestamp(6), "delete"),
        make_change(6, 5, make_timestamp(7), status_id=None),
        make_change(7, 99, make_timestamp(3), status_id=2),
        make_change(8, 99, make_timestamp(3), status_id=3),
    ]
    assert_rows_equal(
        deliver(StatusTransitions, first_batch, late_batch).result(),
        [(1, 2, 1, 1), (2, 3, 3, 2), (3, 2, 1, 1)],
    )


def test_result_is_empty_before_first_batch(spark, small):
    for job_cls in (
        IssueMigration,
        JobMirror,
        NewNotes,
        ChangeValidation,
        ChangeRates,
        StatusTransitions,
    ):
        assert job_cls(spark, small).result().isEmpty()


def test_start_rejects_existing_output_without_checkpoint(spark, small, tmp_path):
    (tmp_path / "job_mirror").mkdir()
    job = JobMirror(spark, Setup(small, output=str(tmp_path)))
    with pytest.raises(FileExistsError, match="progress"):
        job.start(job.read_feed(small))


def test_later_batches_do_not_read_source_job_table(spark, small, tmp_path):
    for job_cls in (NewNotes, StatusTransitions):
        for batch_id, source_path in enumerate([small, str(tmp_path / "nowhere")]):
            batch_path = tmp_path / f"{batch_id}.parquet"
            write_rows(
                batch_path,
                "job_change",
                [
                    make_change(
                        batch_id,
                        1,
                        make_timestamp(batch_id),
                        resolution=["New", "Fixed"][batch_id],
                    )
                ],
            )
            job = job_cls(spark, Setup(source_path, output=str(tmp_path / "output")))
            job.process(spark.read.parquet(str(batch_path)), batch_id)
        assert job.result().count() == 1
