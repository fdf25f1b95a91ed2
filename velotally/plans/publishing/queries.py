"""Write reports and exports, and return the data read back from the output."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from velotally.jobs import interim, reports, run
from velotally.operators import awards, columns, standings, times
from velotally.operators.grid import cell
from velotally.race_data import RaceData
from velotally.schemas import COMPETITION_KEYS, RACE_KEYS
from velotally.sources import csv_export
from velotally.sources.archive import (
    read_race_data,
    read_table,
    read_tables,
    restore_inbox,
)
from velotally.sources.catalog import Namespace
from velotally.sources.database import Database
from velotally.sources.scratch import materialize, create_scratch_folder
from velotally.sources.store import create_scratch_store


def _publish_and_read_lines(
    spark: SparkSession, archive: str, data: RaceData
) -> DataFrame:
    races, quotas = read_tables(spark, archive, "races", "team_quotas")
    store = create_scratch_store(spark)
    reports.store_standings(data, races, quotas, store)
    reports.publish_workbooks(races, store)
    return reports.read_published_lines(store)


def publish_standings_workbooks(spark: SparkSession, archive: str) -> DataFrame:
    """Publish individual, points and team workbooks using per-race settings; return their lines."""
    return _publish_and_read_lines(spark, archive, read_race_data(spark, archive)).drop(
        "path"
    )


def interim_race_load(spark: SparkSession, archive: str) -> DataFrame:
    """Compute each race's three standings as of each upload date, from the files received so far."""
    inbox = restore_inbox(
        spark, archive, "roster_files", "interim_uploads", "workbook_files"
    )
    store = create_scratch_store(spark)
    interim.run_interim(
        run.RaceSetup(*read_tables(spark, archive, *run.SETUP_TABLES)), inbox, store
    )
    return store.read("interim_standings")


def workbooks_to_standings(spark: SparkSession, archive: str) -> DataFrame:
    """Compute all three standings end to end from roster exports and uploaded workbooks."""
    inbox = restore_inbox(spark, archive, "roster_files", "workbook_files")
    setup = run.RaceSetup(*read_tables(spark, archive, *run.SETUP_TABLES))
    store = create_scratch_store(spark)
    run.run_races(setup, inbox, store, [*run.LOAD_STEPS, "standings"], run_id="all")
    return reports.build_report_lines(reports.read_standings(store))


def entry_template_workbooks(spark: SparkSession, archive: str) -> DataFrame:
    """Generate each race's blank award workbook from its award matrices and return the lines."""
    store = create_scratch_store(spark)
    reports.publish_templates(
        *read_tables(spark, archive, "sheet_cells", "race_stages", "category_maps"),
        store,
    )
    return reports.read_template_lines(store)


def export_standings_csv(spark: SparkSession, archive: str) -> DataFrame:
    """Export the general classification as one CSV file per race and category, and read it back."""
    data = read_race_data(spark, archive)
    store = create_scratch_store(spark)
    reports.publish_csv(standings.individual_standings(data), data.results, store)
    return reports.read_published_csv(store)


def rider_result_cards(spark: SparkSession, archive: str) -> DataFrame:
    """Publish and read back one JSON record per rider with position, stage results and points."""
    store = create_scratch_store(spark)
    reports.publish_cards(read_race_data(spark, archive), store)
    return reports.read_published_cards(store)


def _compute_column_widths(df: DataFrame, *column_names: str) -> DataFrame:
    widths_df = columns.compute_column_widths(
        df, RACE_KEYS, {name: name for name in column_names}
    )
    return widths_df.unpivot(RACE_KEYS, list(column_names), "column_name", "width")


def report_column_widths(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the column widths for each race's individual report."""
    riders_df = columns.format_durations(
        times.compute_classification_times(read_race_data(spark, archive))
    )
    return _compute_column_widths(
        riders_df, "bib", "last_name", "first_name", "time_text"
    )


def column_widths(spark: SparkSession, archive: str) -> DataFrame:
    """Compute the column widths for each race's points report."""
    points_df = awards.points_totals(read_race_data(spark, archive))
    return _compute_column_widths(points_df, "bib", "first_name", "last_name", "points")


def group_title(spark: SparkSession, archive: str) -> DataFrame:
    """Return the sheet title for each points competition."""
    competitions_df = (
        awards.points_totals(read_race_data(spark, archive))
        .select(*COMPETITION_KEYS)
        .distinct()
    )
    return columns.add_group_title(competitions_df, ["category", "award_type"])


def replace_table(spark: SparkSession, archive: str) -> DataFrame:
    """Create a table of placings, overwrite its data and schema with the schedule, and return it."""
    namespace = Namespace(spark)
    folder = create_scratch_folder(spark, "tables")
    table = f"awards_{uuid.uuid4().hex}"
    namespace.replace_table(table, read_table(spark, archive, "award_placings"), folder)
    replaced_df = namespace.replace_table(
        table, read_table(spark, archive, "award_schedule"), folder
    )
    # The scratch files are deleted when the application exits, so avoid a dangling catalog entry.
    spark.sql(f"DROP VIEW {namespace[table]}")
    return replaced_df


def partitioned_export(spark: SparkSession, archive: str) -> DataFrame:
    """Export all points standings as one sorted CSV file per race, and read them back."""
    points_df = standings.points_standings(read_race_data(spark, archive))
    folder = create_scratch_folder(spark, "csv")
    csv_export.write_partitioned(
        points_df, RACE_KEYS, ["category", "award_type", "pos"], folder
    )
    return csv_export.read_partitioned(
        spark, points_df.schema.toDDL(), RACE_KEYS, folder
    )
