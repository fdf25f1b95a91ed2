"""Tests for streaming jobs under out-of-order delivery, cross-batch duplicates and failures."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import worked_race
from tests.support import (
    assert_tables_equal,
    configured,
    expected,
    make_df,
    open_duckdb,
    collect_sorted,
)
from tests.xlsx import build_workbook
from velotally import schemas
from velotally.sources import inbox
from velotally.sources.archive import read_race_data, read_table
from velotally.sources.store import Store
from velotally.streaming import live_results, monitors, uploads
from velotally.streaming.replay import read_parquet_stream
from velotally.streaming.sink import StreamingJob


@pytest.fixture(scope="module")
def data(spark, awkward_archive):
    return read_race_data(spark, awkward_archive)


@pytest.mark.parametrize(
    "table",
    [
        "current_results",
        "live_standings",
        "stage_team_standings",
        "feed_archive",
        "feed_activity",
        "timing_sessions",
        "roster_alerts",
        "unconfirmed_results",
    ],
)
def test_handles_out_of_order_and_duplicate_messages(
    spark, awkward_archive, data, store, tmp_path, table
):
    quotas_df = read_table(spark, awkward_archive, "team_quotas")
    job_factories = {
        "current_results": live_results.keep_current_results,
        "live_standings": partial(live_results.keep_live_standings, data=data),
        "stage_team_standings": partial(
            live_results.keep_stage_team_standings, roster=data.roster, quotas=quotas_df
        ),
        "feed_archive": monitors.keep_feed_archive,
        "feed_activity": monitors.keep_feed_activity,
        "timing_sessions": monitors.keep_timing_sessions,
        "roster_alerts": partial(monitors.keep_roster_alerts, roster=data.roster),
        "unconfirmed_results": monitors.keep_unconfirmed_results,
    }
    messages = pq.read_table(f"{awkward_archive}/result_feed.parquet")
    source_dir = tmp_path / "feed"
    source_dir.mkdir()
    for file_index, chunk in enumerate([messages[150:], messages[:200]]):
        pq.write_table(chunk, source_dir / f"{file_index}.parquet")
        job_factories[table](
            read_parquet_stream(spark, source_dir, schemas.RESULT_FEED_SCHEMA)
        ).start(store).awaitTermination()
    assert store.version == 2
    assert_tables_equal(
        store.read(table), expected(open_duckdb(awkward_archive), f"stream_{table}")
    )


@pytest.mark.parametrize(
    "keep", [monitors.keep_timing_sessions, monitors.keep_unconfirmed_results]
)
def test_bytes_read_per_batch_do_not_scale_with_stage_history(spark, tmp_path, keep):
    def make_messages(start: int, end: int):
        """Generate messages in bursts of 100, one hour apart."""
        return spark.range(start, end, numPartitions=1).selectExpr(
            "id AS msg_id",
            "1L AS race_id",
            "'A' AS stage",
            "id % 100 AS bib",
            "'confirmed' AS msg_type",
            "timestamp_seconds(id DIV 100 * 3600 + id % 100) AS sent_at",
        )

    def get_bytes_read() -> int:
        statistics = (
            spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        )
        return statistics.get("file").getLong("bytesRead")

    def measure_last_batch_bytes(history_size: int) -> int:
        store = Store(spark, str(tmp_path / str(history_size)))
        for batch_id, bounds in enumerate(
            [(0, history_size), (history_size + 100, history_size + 110)]
        ):
            job = keep(make_messages(*bounds))
            bytes_before = get_bytes_read()
            job.apply(store, job.stream, batch_id)
        return get_bytes_read() - bytes_before

    # A skipped file's footer is still read once per split, and bytesRead excludes vectored reads.
    measurement_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.files.minPartitionNum": "1",
        "parquet.hadoop.vectored.io.enabled": "false",
    }
    with configured(spark, measurement_conf):
        assert measure_last_batch_bytes(200_000) < 1.2 * measure_last_batch_bytes(
            20_000
        )


class FailsAfterCommit(StreamingJob):
    def apply(self, store, batch, batch_id):
        super().apply(store, batch, batch_id)
        raise RuntimeError("stopped")


def test_failure_before_or_after_commit_does_not_double_count(
    spark, awkward_archive, data, store, tmp_path
):
    placings = pq.read_table(f"{awkward_archive}/award_placings.parquet")
    source_dir = tmp_path / "placings"
    source_dir.mkdir()
    job = live_results.keep_points_totals(
        read_parquet_stream(spark, source_dir, schemas.AWARD_PLACINGS_SCHEMA),
        data.schedule,
        data.roster,
    )

    def fail_before_commit(batch, commit):
        job.fold(batch, commit)
        raise RuntimeError("stopped")

    failing_jobs = [
        replace(job, fold=fail_before_commit),
        FailsAfterCommit(**vars(job)),
    ]
    for file_index, (chunk, failing_job) in enumerate(
        zip([placings[:100], placings[100:]], failing_jobs)
    ):
        pq.write_table(chunk, source_dir / f"{file_index}.parquet")
        with pytest.raises(StreamingQueryException, match="stopped"):
            failing_job.start(store).awaitTermination()
        job.start(store).awaitTermination()
    assert store.version == 2
    assert_tables_equal(
        store.read("points_totals"),
        expected(open_duckdb(awkward_archive), "stream_points_totals"),
    )


def test_only_newer_valid_upload_replaces_stage(spark, store, tmp_path):
    stages_df = make_df(
        spark, schemas.RACE_STAGES_SCHEMA, "stage file_name", ("A", "a.xlsx"), race_id=1
    )
    category_maps_df = make_df(
        spark,
        schemas.CATEGORY_MAPS_SCHEMA,
        "map_name label category",
        ("results", "Elite Männer", "Elite"),
    )
    sheet = worked_race.make_timing_sheet("A")
    upload_dir = str(tmp_path / "uploads")

    def ingest_uploads(*daily_uploads):
        rows = [
            (day, datetime(2024, 6, day, tzinfo=UTC), content)
            for day, content in daily_uploads
        ]
        metadata = {"race_id": 1, "file_name": "a.xlsx", "book_kind": "results"}
        inbox.restore_uploads(
            make_df(
                spark,
                schemas.WORKBOOK_FILES_SCHEMA,
                "upload_id uploaded_at content",
                *rows,
                **metadata,
            ),
            upload_dir,
        )
        uploads.keep_stage_results(upload_dir, stages_df, category_maps_df).start(
            store
        ).awaitTermination()
        return collect_sorted(
            uploads.summarize_uploads(store), "upload_id result_rows non_finishers"
        )

    # The unreadable uploads are synthetic test data.
    assert ingest_uploads((2, build_workbook(sheet)), (9, b"no workbook")) == [
        (2, 7, 1)
    ]
    assert ingest_uploads(
        (1, build_workbook(sheet[:6])), (8, build_workbook(sheet, []))
    ) == [(2, 7, 1)]
    assert ingest_uploads((3, build_workbook(sheet[:4])), (7, b"")) == [(3, 0, 0)]
    assert collect_sorted(store.read("upload_quarantine"), "upload_id problem") == [
        (7, "unreadable"),
        (8, "no_heading"),
        (9, "unreadable"),
    ]

    (tmp_path / "uploads/stray.xlsx").touch()
    assert ingest_uploads((7, build_workbook(sheet))) == [(7, 7, 1)]
    assert collect_sorted(store.read("upload_quarantine"), "upload_id") == [(8,), (9,)]
    assert collect_sorted(store.read(inbox.MISPLACED_FILES), "length") == [(0,)]
