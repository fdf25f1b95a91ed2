"""Publish standings workbooks, award entry templates, CSV files and result cards."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.operators import placing_sheets, schedule_sheets, standings
from velotally.operators.columns import add_group_title, union_sources
from velotally.operators.grid import cell
from velotally.operators.joins import attach, materialize_lookup
from velotally.parallel import run_concurrently
from velotally.race_data import RaceData
from velotally.schemas import CLASSIFICATION_KEYS, RACE_KEYS, RIDER_KEYS
from velotally.sources.csv_export import write_partitioned, read_blocks
from velotally.sources.editions import (
    write_edition_pointers,
    publish_edition,
    read_editions,
)
from velotally.sources.scratch import materialize
from velotally.sources.store import Store
from velotally.sources.workbook_export import (
    Layout,
    Margins,
    read_exported,
    workbook_export,
)

# Layouts of the three reports. The headers match the timing sheets that officials already use.
REPORT_LAYOUTS = {
    layout.name: layout
    for layout in (
        Layout(
            "individual",
            ["category"],
            {
                "pos": "Pos.",
                "bib": "Nr.",
                "last_name": "Name",
                "first_name": "Vorname",
                "time_text": "Gesamtzeit",
            },
        ),
        Layout(
            "points",
            ["category", "award_type"],
            {
                "pos": "Pos.",
                "bib": "Nr.",
                "first_name": "Vorname",
                "last_name": "Name",
                "points": "Punkte",
            },
        ),
        Layout(
            "team",
            ["category"],
            {"pos": "Pos.", "team": "Teamname", "time_text": "Gesamtzeit"},
        ),
    )
}
STANDINGS_TABLES = (
    *(f"{report}_standings" for report in REPORT_LAYOUTS),
    "unknown_team_methods",
)
TEMPLATE_LAYOUT = Layout(
    "template",
    ["stage", "category"],
    {column: header for header, column in placing_sheets.PLACING_HEADERS.items()},
    line="line",
)
STANDINGS_CSV_SCHEMA = (
    "pos int, bib long, last_name string, first_name string, time_text string,"
    " race_id long, category string"
)
RESULT_CARD_SCHEMA = (
    "race_id long, bib long, category string, pos int, last_name string, time_text string,"
    " stages array<struct<stage string, place int, time_us long, status string>>,"
    " awards array<struct<category string, award_type string, pos int, points long>>"
)


def store_standings(
    data: RaceData, races: DataFrame, quotas: DataFrame, store: Store
) -> None:
    """Rank ``races`` using per-race settings and write the three ``<report>_standings`` tables.

    Races with an unknown team method get no team ranking and go to ``unknown_team_methods``.
    """
    # Materialize the settings so their size is known and the join need not shuffle the results.
    races = materialize_lookup(races.select(*RACE_KEYS, "team_method", "with_laps"))
    race_keys = races.select(*RACE_KEYS)
    unknown_methods = races.filter(
        ~F.col("team_method").isin(*standings.TEAM_METHODS)
    ).select(*RACE_KEYS, "team_method")
    with store.commit() as commit:

        def write_time_standings() -> None:
            adjusted = standings.apply_race_settings(data, races)
            ranked = standings.individual_standings(adjusted)
            individual = commit.replace("individual_standings", ranked, race_keys)
            teams = standings.team_standings_by_race_settings(
                adjusted, individual, races, quotas
            )
            commit.replace("team_standings", teams, race_keys)

        def write_points_standings() -> None:
            points = attach(
                standings.points_standings(data), races, RACE_KEYS, "left_semi"
            )
            commit.replace("points_standings", points, race_keys)
            commit.replace("unknown_team_methods", unknown_methods, race_keys)

        run_concurrently(store.spark, write_time_standings, write_points_standings)


def read_standings(store: Store) -> dict[str, DataFrame]:
    """Read the three standings tables, keyed by report, adding each ranking's ``title``."""
    snapshot = store.snapshot()
    return {
        report: add_group_title(snapshot.read(f"{report}_standings"), layout.sheet_by)
        for report, layout in REPORT_LAYOUTS.items()
    }


def _report_line_columns(
    report: Column, pos: Column, entrant: Column, score: Column
) -> list:
    return [
        *RACE_KEYS,
        report.alias("report"),
        "title",
        pos.cast("int").alias("pos"),
        entrant.cast("string").alias("entrant"),
        score.cast("string").alias("score"),
    ]


def build_report_lines(standings_by_report: Mapping[str, DataFrame]) -> DataFrame:
    """Union all reports into a common schema with position, entrant and score."""

    def to_lines(report: str, df: DataFrame) -> DataFrame:
        pos, entrant, *_, score = map(F.col, REPORT_LAYOUTS[report].headers)
        return df.select(*_report_line_columns(F.lit(report), pos, entrant, score))

    return union_sources(
        *(to_lines(report, df) for report, df in standings_by_report.items())
    )


def _publish(store: Store, table: str, races: DataFrame, workbooks: list[tuple]) -> str:
    """Write workbooks to their fixed paths and record them as the current files for ``races``.

    Files from earlier runs that a race no longer produces are recorded in ``outdated_<table>``.
    """
    files = workbook_export(workbooks, store.folder.uri)
    race_keys = races.select(*RACE_KEYS)
    table_names = (table, f"outdated_{table}")
    with store.commit() as commit:
        existing = union_sources(
            *(commit.read(name, like=files) for name in table_names)
        )
        outdated = existing.join(race_keys.distinct(), RACE_KEYS, "left_semi").subtract(
            files
        )
        commit.replace_all(dict(zip(table_names, (files, outdated))), race_keys)
    return store.folder.uri


def publish_workbooks(
    races: DataFrame, store: Store, margins: Margins = Margins()
) -> str:
    """Write the stored standings of ``races`` into the store as ``<race_id>/<report>.xlsx``."""
    race_keys = materialize_lookup(races.select(*RACE_KEYS))
    workbooks = [
        (
            replace(REPORT_LAYOUTS[report], margins=margins),
            attach(df, race_keys, RACE_KEYS, "left_semi"),
        )
        for report, df in read_standings(store).items()
    ]
    return _publish(store, "report_files", races, workbooks)


def read_published_lines(store: Store) -> DataFrame:
    """Read the current workbooks using the :func:`build_report_lines` schema plus ``path``."""
    rows = read_exported(store.read("report_files"), store.folder.uri)
    last_column = F.coalesce(
        *(
            F.when(F.col("name") == name, len(layout.headers))
            for name, layout in REPORT_LAYOUTS.items()
        )
    )
    race, report, *line_cols = _report_line_columns(
        F.col("name"), cell(1), cell(2), cell(last_column)
    )
    return rows.select(race, report, F.col("file_name").alias("path"), *line_cols)


def publish_templates(
    cells: DataFrame, race_stages: DataFrame, category_maps: DataFrame, store: Store
) -> str:
    """Build blank award sheets from the award matrices and write ``<race_id>/template.xlsx``."""
    schedule = schedule_sheets.award_schedule(cells, race_stages, category_maps)
    lines = materialize(
        placing_sheets.build_entry_template(schedule, schedule_sheets.SOURCE_ORDER)
    )
    races = cells.filter(F.col("book_kind") == "schedule")
    return _publish(store, "template_files", races, [(TEMPLATE_LAYOUT, lines)])


def read_template_lines(store: Store) -> DataFrame:
    """Read the rows of the current award entry templates."""
    rows = read_exported(store.read("template_files"), store.folder.uri)
    return rows.select(
        *RACE_KEYS,
        "sheet_idx",
        "title",
        "row_no",
        cell(1).cast("int").alias("lap"),
        cell(2).alias("award_type"),
        cell(3).cast("int").alias("place"),
    )


def publish_csv(standings_df: DataFrame, races: DataFrame, store: Store) -> str:
    """Write a general classification as one CSV file per race and category.

    Each run writes to a new folder. Once the write completes, its manifest is stored in
    ``csv_blocks`` and ``<race_id>/csv.txt`` points to that folder, which holds the race's current
    files and no stale ones.
    """
    rows = standings_df.select(
        *REPORT_LAYOUTS["individual"].headers, *CLASSIFICATION_KEYS
    )
    with store.commit() as commit:
        edition_dir = commit.new_folder("csv")
        output_path = store.folder.path(edition_dir)
        blocks = write_partitioned(rows, CLASSIFICATION_KEYS, ["pos"], output_path)
        manifest = blocks.withColumn(
            "file", F.concat_ws("/", F.lit(edition_dir), "file")
        )
        commit.replace("csv_blocks", manifest, races.select(*RACE_KEYS))
    write_edition_pointers(store, "csv", races, output_path)
    return output_path


def read_published_csv(store: Store) -> DataFrame:
    """Read the records of the current CSV files."""
    records = read_blocks(
        store.read("csv_blocks"),
        STANDINGS_CSV_SCHEMA,
        CLASSIFICATION_KEYS,
        store.folder.uri,
    )
    return records.select(
        *CLASSIFICATION_KEYS, "record_no", *REPORT_LAYOUTS["individual"].headers
    )


def build_result_cards(data: RaceData) -> DataFrame:
    """Build one nested record per rider for a results website, without contact or licence data."""

    def collect_per_rider(df: DataFrame, output_col: str, *columns: str) -> DataFrame:
        return df.groupBy(*RIDER_KEYS).agg(
            F.sort_array(F.collect_list(F.struct(*columns))).alias(output_col)
        )

    stages = collect_per_rider(
        data.results, "stages", "stage", "place", "time_us", "status"
    )
    awards = collect_per_rider(
        standings.points_standings(data),
        "awards",
        "category",
        "award_type",
        "pos",
        "points",
    )
    return (
        standings.individual_standings(data)
        .select(*RIDER_KEYS, "category", "pos", "last_name", "time_text")
        .join(stages, RIDER_KEYS)
        .join(awards, RIDER_KEYS, "left")
        .withColumn("awards", F.coalesce("awards", F.array()))
    )


def publish_cards(data: RaceData, store: Store) -> str:
    """Write the result cards as UTF-8 JSON lines."""
    writer = build_result_cards(data).write.mode("append")
    return publish_edition(store, "cards", data.results, writer.json)


def read_published_cards(store: Store) -> DataFrame:
    """Read the current result cards."""
    return read_editions(
        store, "cards", store.spark.read.schema(RESULT_CARD_SCHEMA).json
    )
