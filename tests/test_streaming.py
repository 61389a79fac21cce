"""Test streaming jobs with restarts, late-arriving data and reprocessed micro-batches."""

import random
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F
from markbook.plans.warehouse import Warehouse
from markbook.session import temporary_setting
from markbook.settings import BUCKET_BYTES, BUCKET_LAYERS
from markbook.sources.tables import stream_table
from markbook.streaming.job import StreamJob
from markbook.streaming.pages import AttemptStatus, FetchHealth, ListIngest
from markbook.streaming.performances import SeasonLeaders
from markbook.streaming.replay import replay
from markbook.streaming.uploads import UploadIngest
from tests.support import (
    make_attempt,
    countries,
    data_files,
    make_complete_attempt,
    list_page,
    make_pages_df,
    make_raw_df,
    collect_sorted_rows,
    make_raw_files_df,
    collect_sorted_values,
    work_done,
)


def run_job(job: StreamJob) -> None:
    job.catch_up(
        stream_table(job.warehouse.spark, (job.state / "landing").path, job.table)
    )


def deliver_and_run(job: StreamJob, df) -> None:
    df.write.parquet((job.state / "landing").path, mode="append")
    run_job(job)


def simulate_uncommitted_batch(job: StreamJob) -> None:
    """Rerun the job as if it had crashed after writing its last batch but before committing it."""
    commits_dir = Path(job.state.path, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        path.unlink()
    run_job(job)
    assert (commits_dir / str(last_batch_id)).exists()


def test_keeps_latest_attempt_regardless_of_arrival_order(warehouse):
    job = ListIngest(warehouse)
    older = make_complete_attempt("2025-01-01", "Old")
    newer = make_complete_attempt("2025-02-01", "A", "B")
    deliver_and_run(job, make_pages_df(newer[1:], older[:1]))
    assert job.result().isEmpty()
    deliver_and_run(job, make_pages_df(newer[:1]))
    simulate_uncommitted_batch(job)
    assert collect_sorted_values(job.result(), "competitor") == ["A", "B"]

    files_before = data_files(warehouse.raw.folder)
    deliver_and_run(job, make_pages_df(older[1:]))
    run_job(job)
    assert data_files(warehouse.raw.folder) == files_before


def test_redelivered_page_can_invalidate_attempt(warehouse):
    job = ListIngest(warehouse)
    deliver_and_run(job, make_pages_df(make_complete_attempt("2025-01-01", "A")))
    deliver_and_run(job, make_pages_df(make_attempt("2025-01-01", list_page())))
    assert job.result().isEmpty()


def test_log_compacts_to_live_attempts_and_retains_history_for_fallback(
    spark, warehouse
):
    job = ListIngest(warehouse)
    attempts = [
        make_complete_attempt(f"2025-01-{day:02}", f"Day {day}") for day in range(1, 21)
    ]
    with temporary_setting(spark, BUCKET_LAYERS.name, "1"):
        deliver_and_run(job, make_pages_df(*attempts[:10]))
        deliver_and_run(job, make_pages_df(*attempts[10:]))
        simulate_uncommitted_batch(job)
        assert collect_sorted_rows(job.log.read(), "page", "is_floor") == [
            (1, False),
            (2, False),
            (None, True),
        ]
        assert collect_sorted_values(job.result(), "competitor") == ["Day 20"]
        deliver_and_run(job, make_pages_df(make_attempt("2025-01-20", list_page())))
    assert collect_sorted_values(job.result(), "competitor") == ["Day 19"]


def test_batch_does_not_rewrite_existing_files(warehouse):
    job = ListIngest(warehouse)
    deliver_and_run(
        job,
        make_pages_df(
            make_complete_attempt("2025-01-01", "A"),
            make_complete_attempt("2025-01-01", "B", sex="x"),
        ),
    )
    files_before = set(data_files(warehouse.raw.folder) + data_files(job.log.folder))
    deliver_and_run(job, make_pages_df(make_complete_attempt("2025-02-01", "C")))
    files_after = set(data_files(warehouse.raw.folder) + data_files(job.log.folder))
    assert files_before < files_after and len(files_after - files_before) == 2
    assert collect_sorted_values(job.result(), "competitor") == ["B", "C"]


def test_late_page_io_stays_bounded_as_store_grows_tenfold(spark, tmp_path):
    def measure_io(num_lists: int):
        job = ListIngest(Warehouse(spark, str(tmp_path / str(num_lists))))
        # Use random names so that compression does not make the store size negligible.
        names = [random.Random(seed).randbytes(200).hex() for seed in range(num_lists)]
        attempts = [
            make_complete_attempt("2025-01-01", "A", discipline=name) for name in names
        ]
        late_page = attempts[0].pop()
        deliver_and_run(job, make_pages_df(*attempts))
        with work_done(spark) as io_metrics:
            deliver_and_run(job, make_pages_df([late_page]))
        assert job.result().count() == num_lists
        return io_metrics

    with temporary_setting(spark, BUCKET_BYTES.name, "60000"):
        small_store_io = measure_io(num_lists=150)
        large_store_io = measure_io(num_lists=1500)
    assert 0 < large_store_io["read"] < 2 * small_store_io["read"]
    assert 0 < large_store_io["written"] < 2 * small_store_io["written"]


def test_fallback_reads_one_bucket_of_superseded_pages(spark, warehouse):
    job = ListIngest(warehouse)
    names = [random.Random(seed).randbytes(200).hex() for seed in range(300)]
    competitor_by_date = {"2025-01-01": "Old", "2025-02-01": "New"}
    attempts = [
        make_complete_attempt(*entry, discipline=name)
        for name in names
        for entry in competitor_by_date.items()
    ]
    with temporary_setting(spark, BUCKET_BYTES.name, "60000"):
        deliver_and_run(job, make_pages_df(*attempts))
        job.log.compact()
    pages_df = job.log.all_pages(make_pages_df(attempts[0]))
    assert pages_df.count() == 4
    superseded_files = data_files(job.state / "superseded_pages")
    assert (
        len(superseded_files) >= 8
        and sum("superseded_pages" in file for file in pages_df.inputFiles()) == 1
    )


def test_attempt_status_updates_as_pages_arrive(warehouse):
    job = AttemptStatus(warehouse)
    first_page, end_page, trailing_failed_page = make_attempt(
        "2025-01-01", list_page("A"), list_page(), None
    )
    late_stored_at = datetime(2025, 1, 9)
    steps = [
        (trailing_failed_page, ("failed", None, None)),
        (end_page, ("waiting", 2, None)),
        (first_page | {"stored_at": late_stored_at}, ("complete", 2, late_stored_at)),
    ]
    for page, expected in steps:
        deliver_and_run(job, make_pages_df([page]))
        assert collect_sorted_rows(job.result(), "status", "end_page", "ready_at") == [
            expected
        ]


def test_late_pages_are_counted_once_in_their_fetch_hour(warehouse):
    job = FetchHealth(warehouse)
    on_time_page, failed_page = make_attempt("2025-01-01T10:59", "é", None)
    deliver_and_run(
        job, make_pages_df([on_time_page | {"stored_at": datetime(2025, 1, 1, 11, 59)}])
    )
    deliver_and_run(
        job, make_pages_df([failed_page | {"stored_at": datetime(2026, 1, 1)}])
    )
    simulate_uncommitted_batch(job)
    assert collect_sorted_rows(job.result()) == [
        (1, datetime(2025, 1, 1, 10), 2, 1, 1, 2, 0.5)
    ]


def test_late_row_can_replace_season_leader(warehouse):
    job = SeasonLeaders(warehouse)
    deliver_and_run(
        job, make_raw_df({"competitor": "B"}, {"mark": "9.00", "wind": "+2.1"})
    )
    deliver_and_run(
        job,
        make_raw_df({"competitor": "C", "date": "01 JAN 2024"}, {"competitor": "A"}),
    )
    simulate_uncommitted_batch(job)
    assert collect_sorted_rows(job.result(), "best_mark", "competitor", "listings") == [
        (10.0, "C", 3)
    ]


def test_replay_is_idempotent(warehouse):
    for _ in range(2):
        leaders_df = replay(
            SeasonLeaders(warehouse), make_raw_df({}, {}, {"mark": "9.9"}), deliveries=2
        )
        assert collect_sorted_rows(leaders_df, "best_mark", "listings") == [(9.9, 3)]


def test_only_newer_readable_file_replaces_upload_at_same_path(spark, warehouse):
    def make_upload_df(file_id: int, day: int, content: str):
        return make_raw_files_df(
            ("all-time/male/jumps_high-jump_senior.csv", content)
        ).withColumns(
            {
                "file_id": F.lit(file_id).cast("bigint"),
                "modified_at": F.lit(f"2026-01-0{day}").cast("timestamp_ntz"),
            }
        )

    job = UploadIngest(warehouse)
    deliver_and_run(job, make_upload_df(1, 2, "mark\na\nb\n"))
    older_df = make_upload_df(2, 1, "mark\nolder")
    unreadable_df = make_upload_df(3, 3, 'mark\n"')
    ignored_df = older_df.union(unreadable_df).union(make_upload_df(4, 3, "mark"))
    deliver_and_run(job, ignored_df)
    assert collect_sorted_values(job.result(), "mark") == ["a", "b"]
    deliver_and_run(job, make_upload_df(5, 2, "mark\nsame time\n"))
    simulate_uncommitted_batch(job)
    assert collect_sorted_rows(job.result(), "file_id", "mark") == [(5, "same time")]
    quarantine_df = spark.read.parquet((warehouse.reports / "upload_quarantine").path)
    assert collect_sorted_rows(quarantine_df, "file_id", "status") == [
        (3, "open_quote")
    ]
