"""Data quality checks on the sheets and the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from velotally.analysis import record_audits, sheet_audits
from velotally.operators import result_sheets
from velotally.sources.archive import read_table, read_tables


def result_sheet_sections(spark: SparkSession, archive: str) -> DataFrame:
    """Return the category sections and status subsections of each timing sheet."""
    cells, category_maps = read_tables(spark, archive, "sheet_cells", "category_maps")
    marked_df = result_sheets.find_markers(
        result_sheets.result_rows(cells), category_maps
    )
    return result_sheets.compute_section_intervals(marked_df)


def skipped_result_rows(spark: SparkSession, archive: str) -> DataFrame:
    """Find rows that look like rider results but would be silently dropped during ingestion."""
    tables = read_tables(spark, archive, "sheet_cells", "race_stages", "category_maps")
    return sheet_audits.skipped_result_rows(*tables)


def result_header_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile timing sheet columns to detect schema drift and ignored data."""
    return sheet_audits.result_header_profile(read_table(spark, archive, "sheet_cells"))


def unmapped_labels(spark: SparkSession, archive: str) -> DataFrame:
    """Find rider classes, matrix titles and headings that are missing from the category maps."""
    return sheet_audits.unmapped_labels(
        *read_tables(spark, archive, "sheet_cells", "riders", "category_maps")
    )


def roster_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """Find duplicate bib and transponder assignments within a race."""
    return record_audits.roster_conflicts(read_table(spark, archive, "riders"))


def reconcile_results_with_roster(spark: SparkSession, archive: str) -> DataFrame:
    """Find riders whose results do not match their registration or distort their total."""
    return record_audits.reconcile_results_with_roster(
        *read_tables(spark, archive, "stage_results", "riders")
    )


def award_coverage(spark: SparkSession, archive: str) -> DataFrame:
    """Find scoring places that are unfilled, unscheduled or contested."""
    return record_audits.award_coverage(
        *read_tables(spark, archive, "award_schedule", "award_placings")
    )


def ineligible_placings(spark: SparkSession, archive: str) -> DataFrame:
    """Find placings awarded to riders who could not have completed that lap."""
    tables = read_tables(spark, archive, "award_placings", "stage_results", "riders")
    return record_audits.ineligible_placings(*tables)


def place_time_conflicts(spark: SparkSession, archive: str) -> DataFrame:
    """Find finishers placed directly behind a slower rider."""
    return record_audits.place_time_conflicts(
        read_table(spark, archive, "stage_results")
    )


def timing_outliers(spark: SparkSession, archive: str) -> DataFrame:
    """Find finishing times that are outliers within their stage and category."""
    return record_audits.timing_outliers(read_table(spark, archive, "stage_results"))
