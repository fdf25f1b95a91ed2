"""Streaming ingestion of uploaded result workbooks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.jobs.load import UPLOAD_ORDER, evolve_results_schema
from velotally.jobs.rosters import get_latest_files
from velotally.operators import result_sheets
from velotally.operators.columns import union_sources
from velotally.rules import DEFAULT_RULES, Rules
from velotally.schemas import FILE_KEYS, STAGE_KEYS
from velotally.sources.inbox import MISPLACED_FILES
from velotally.sources.scratch import materialize
from velotally.sources.store import Commit, Store
from velotally.sources.workbook_scan import split_unreadable
from velotally.sources.workbook_source import stream_inbox
from velotally.streaming.sink import StreamingJob


def keep_stage_results(
    folder: str,
    race_stages: DataFrame,
    category_maps: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> StreamingJob:
    """Build the job that syncs ``stage_results`` with each stage's latest valid upload.

    ``uploads_in_force`` tracks that upload, so an older one that arrives late has no effect.
    Uploads that are empty, unreadable or contain an invalid sheet go to ``upload_quarantine``,
    and files with no race ID go to ``misplaced_files``. Each batch processes only new files.
    """

    def process_batch(batch: DataFrame, commit: Commit) -> None:
        scanned = materialize(batch)
        has_race_id = F.col("race_id").isNotNull()
        commit.upsert(
            MISPLACED_FILES,
            scanned.filter(~has_race_id).select("path", "length"),
            ["path"],
        )
        cells, unreadable = split_unreadable(scanned.filter(has_race_id))
        rows = materialize(
            result_sheets.read_result_sheets(cells, category_maps, rules)
        )
        problem = F.lit("unreadable").alias("problem")
        read_errors = unreadable.select(*FILE_KEYS, "upload_id", problem, "error")
        upload_errors = union_sources(
            read_errors, result_sheets.faulty_sheets(rows, race_stages)
        )
        quarantined = commit.replace(
            "upload_quarantine", upload_errors, scanned.select("upload_id")
        )

        valid_uploads = (
            cells.select(*FILE_KEYS, *UPLOAD_ORDER)
            .distinct()
            .join(quarantined, "upload_id", "left_anti")
        )
        candidates = result_sheets.attach_stage(
            get_latest_files(valid_uploads, FILE_KEYS, UPLOAD_ORDER), race_stages
        )
        current_uploads = commit.read("uploads_in_force", like=candidates).select(
            *STAGE_KEYS, F.struct(*UPLOAD_ORDER).alias("in_force")
        )
        newer_uploads = candidates.join(current_uploads, STAGE_KEYS, "left").filter(
            F.col("in_force").isNull() | (F.struct(*UPLOAD_ORDER) > F.col("in_force"))
        )
        accepted_uploads = commit.upsert(
            "uploads_in_force", newer_uploads.drop("in_force"), STAGE_KEYS
        )
        results = result_sheets.stage_results(
            rows.join(accepted_uploads, "upload_id", "left_semi"),
            accepted_uploads,
            rules,
        )
        commit.replace(
            "stage_results",
            evolve_results_schema(commit, results),
            accepted_uploads.select(*STAGE_KEYS),
        )

    stream_factory = partial(
        stream_inbox, race_stages.sparkSession, folder, bookKind="results"
    )
    return StreamingJob("stage_results", stream_factory, process_batch)


def summarize_uploads(store: Store) -> DataFrame:
    """Return each stage's current upload, with the row counts and total time of its stored results."""
    snapshot = store.snapshot()
    stage_totals = (
        snapshot.read("stage_results")
        .groupBy(*STAGE_KEYS)
        .agg(
            F.count("*").alias("result_rows"),
            F.count("status").alias("non_finishers"),
            F.sum("time_us").alias("time_us"),
        )
    )
    return (
        snapshot.read("uploads_in_force")
        .select(*STAGE_KEYS, "upload_id")
        .join(stage_totals, STAGE_KEYS, "left")
        .fillna(0)
    )
