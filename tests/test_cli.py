"""End-to-end tests for the command-line interface."""

import os
from datetime import UTC, datetime

import pytest

from tests import worked_race
from tests.support import SECOND_US, make_df, collect_sorted, make_table_df
from tests.xlsx import build_workbook
from velotally import cli
from velotally.jobs import reports, run
from velotally.schemas import RESULT_FEED_SCHEMA
from velotally.settings import Settings
from velotally.sources.store import Store
from velotally.sources.workbook_scan import workbook_cells


class CliWorkspace:
    """Runs CLI commands with the example race's inbox, settings file and output directory."""

    def __init__(self, spark, base_dir):
        self.inbox = base_dir / "in"
        self.settings = base_dir / "race.toml"
        self.output = base_dir / "out"
        self.store = Store(spark, str(self.output))
        worked_race.write_inbox(self.inbox)
        database_toml = (
            '[database]\nurl = "jdbc:derby:memory:desk;create=true"\nconnections = 2\n'
        )
        self.settings.write_text(
            database_toml + worked_race.SETTINGS_TOML, encoding="utf-8"
        )

    def __call__(self, *words) -> int:
        return cli.main(
            [
                *map(str, words),
                "--settings",
                str(self.settings),
                "--output",
                str(self.output),
            ]
        )

    def title_and_leader(self, report: str) -> tuple[str, str]:
        """Return cells A1 and B4 of the first sheet of race 1's workbook, read directly by path."""
        cells = workbook_cells((self.output / f"1/{report}.xlsx").read_bytes())
        text_by_cell = {
            (sheet_idx, row_no, col_no): text
            for sheet_idx, _, row_no, col_no, text, _ in cells
        }
        return text_by_cell[1, 1, 1], text_by_cell[1, 4, 2]


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory):
    workspace = CliWorkspace(spark, tmp_path_factory.mktemp("desk"))
    assert workspace("run", "--input", workspace.inbox) == 0
    return workspace


def test_run_publishes_three_workbooks(desk):
    standings = collect_sorted(
        desk.store.read("individual_standings"), "pos bib time_us"
    )
    assert [
        (bib, time_us // SECOND_US) for _, bib, time_us in standings
    ] == worked_race.EXPECTED_INDIVIDUAL_STANDINGS
    leaders = reports.read_published_lines(desk.store).filter("pos = 1")
    assert collect_sorted(leaders, "report title entrant score") == [
        ("individual", "Elite", "7", "1:00:40"),
        ("points", "Elite_Sprint", "1", "10"),
        ("points", "Elite_Zeit", "1", "6"),
        ("team", "Elite", "Beta", "2:45:47"),
    ]


def test_load_reports_rejected_races_and_preserves_existing_rows(
    desk, tmp_path, capsys
):
    for race_id in (1, 2, 3, 4):
        worked_race.write_inbox(tmp_path, race_id)
    # Simulate corrupt and misplaced input files.
    (tmp_path / "1/results/Ziel A ü.xlsx").write_bytes(
        build_workbook(worked_race.make_timing_sheet("A")[:5])
    )
    (tmp_path / "1/placings/filled.xlsx").write_bytes(
        build_workbook([["no underscore"]])
    )
    (tmp_path / "2/schedule/plan.xlsx").write_bytes(b"cut off")
    (tmp_path / "3/schedule").rename(tmp_path / "3/notes")
    (tmp_path / "4/csv/riders.csv").write_text("a;b")
    (tmp_path / "stray.xlsx").touch()

    assert desk("load", "--input", tmp_path) == cli.EXIT_SOME_REJECTED
    stdout = capsys.readouterr().out
    assert "bad_title" in stdout and "misplaced_files: 1 rows, stored under" in stdout
    expected_outcomes = [
        (1, "invalid"),
        (2, "unreadable"),
        (3, "missing_file"),
        (4, "no_roster"),
    ]
    assert collect_sorted(desk.store.read("load_outcomes")) == expected_outcomes
    assert collect_sorted(desk.store.read("stage_results"), "race_id") == [(1,)] * len(
        worked_race.RIDES
    )

    assert desk("load", "--input", desk.inbox) == 0
    assert collect_sorted(desk.store.read("stage_results"), "race_id") == [(1,)] * len(
        worked_race.RIDES
    )


def test_templates_and_exports(desk):
    assert (
        desk("templates", "--input", desk.inbox)
        == desk("export-csv")
        == desk("export-cards")
        == 0
    )
    assert reports.read_template_lines(desk.store).count() == len(worked_race.SCHEDULE)
    assert (
        reports.read_published_csv(desk.store).count()
        == reports.read_published_cards(desk.store).count()
        == 7
    )


def test_sql_backfill_and_query_commands(desk, awkward_archive):
    desk("sql", "SELECT bib, bonus_s FROM rider_bonus")
    assert collect_sorted(desk.store.read("answer")) == [(1, 6), (4, 2), (5, 3)]
    desk("backfill", "--from-season", 2020, "--to-season", 2024)
    assert desk.store.read("season_standings").count() == 7
    desk("query", "roster_conflicts", "--archive", awkward_archive)
    assert not desk.store.read("roster_conflicts").isEmpty()


def test_copy_to_database_overwrites_and_report_reads_from_database(
    spark, desk, awkward_archive, tmp_path
):
    assert (
        desk("copy-to-database", "--archive", awkward_archive)
        == desk("copy-to-database")
        == 0
    )
    other_workspace = CliWorkspace(spark, tmp_path)
    assert other_workspace("report", "--from-database") == 0
    assert other_workspace.title_and_leader("individual") == ("Elite", "7")

    edited_results = (
        worked_race.make_race_data(spark)
        .results.filter("bib < 7")
        .replace("Elite", "Renamed")
    )
    Settings.read(desk.settings).open_database().replace_table(
        "stage_results", edited_results
    )
    assert other_workspace("report", "--from-database") == 0
    assert other_workspace.title_and_leader("individual") == ("Renamed", "5")


def test_interim_ranks_two_of_four_stages_with_custom_headers(spark, tmp_path):
    workspace = CliWorkspace(spark, tmp_path)
    pending_stages = "".join(
        f'{{ stage = "{stage}", file_name = "{stage}.xlsx" }},' for stage in "CD"
    )
    headers_toml = '[rules.result_headers]\nPlatz = "Pos."\n'
    settings = headers_toml + worked_race.SETTINGS_TOML.replace(
        "stages = [", f"stages = [{pending_stages}"
    )
    workspace.settings.write_text(settings, encoding="utf-8")
    title, stages, *awards = worked_race.AWARD_MATRIX
    matrix = [title, [*stages, None, None, None, "C", None, "D"], *awards]
    (workspace.inbox / "1/schedule/plan.xlsx").write_bytes(build_workbook(matrix))
    second_stage = worked_race.make_timing_sheet("B")
    second_stage[2][0] = second_stage[4][2] = "Platz"
    (workspace.inbox / "1/results/Ziel B ü.xlsx").write_bytes(
        build_workbook(second_stage)
    )
    # Simulate a corrupt upload.
    (workspace.inbox / "1/results/C.xlsx").write_bytes(b"cut off")
    for path in workspace.inbox.rglob("*.*"):
        day = {"Ziel B ü.xlsx": 2, "C.xlsx": 3}.get(path.name, 1)
        os.utime(path, (0, datetime(2024, 6, day, tzinfo=UTC).timestamp()))

    assert workspace("interim", "--input", workspace.inbox) == cli.EXIT_SOME_REJECTED
    leaders = workspace.store.read("interim_standings").filter(
        "report = 'individual' AND pos = 1"
    )
    assert collect_sorted(leaders, "stages_ridden stages_pending entrant") == [
        (1, 3, "1"),
        (2, 2, "7"),
    ]
    assert collect_sorted(workspace.store.read("rejected_runs"), "outcome") == [
        ("unreadable",)
    ]
    assert workspace.title_and_leader("team") == ("Elite", "Beta")
    names = collect_sorted(workspace.store.read("stage_results"), "last_name")
    assert len(names) == len(worked_race.RIDES) and ("Platz",) in names


def test_load_requires_settings(desk):
    version = desk.store.version
    with pytest.raises(SystemExit, match="--settings"):
        cli.main(["load", "--input", str(desk.inbox), "--output", str(desk.output)])
    assert desk.store.version == version


def test_feed_corrections_update_live_standings_and_stored_results(spark, tmp_path):
    workspace = CliWorkspace(spark, tmp_path)
    feed_dir = str(tmp_path / "feed")
    for table, df in worked_race.make_race_data(spark).by_table_name().items():
        workspace.store.replace_table(table, df)
    sent_at = datetime(2024, 6, 3, tzinfo=UTC)
    common_fields = {
        "race_id": 1,
        "stage": "A",
        "category": "Elite",
        "sent_at": sent_at,
        "received_at": sent_at,
    }
    messages = [(1, 7, "withdrawn", None), (2, 6, "corrected", 100 * SECOND_US)]
    make_df(
        spark,
        RESULT_FEED_SCHEMA,
        "msg_id bib msg_type time_us",
        *messages,
        **common_fields,
    ).write.parquet(feed_dir)

    live_dir = str(tmp_path / "live")
    cli.main(
        [
            "watch",
            "standings",
            "--input",
            feed_dir,
            "--loaded",
            str(workspace.output),
            "--output",
            live_dir,
        ]
    )
    podium = Store(spark, live_dir).read("live_standings").filter("pos <= 3")
    assert collect_sorted(podium, "pos bib") == [(1, 6), (2, 5), (3, 3)]

    workspace("merge-feed", "--input", feed_dir)
    workspace.store.replace_table(
        "stage_results", worked_race.make_race_data(spark).results
    )
    workspace("merge-feed", "--input", feed_dir)
    workspace("compact", "stage_results")
    merged_results = workspace.store.read("stage_results").filter(
        "stage = 'A' AND bib >= 6"
    )
    assert collect_sorted(merged_results, "bib time_us") == [(6, 100 * SECOND_US)]


def test_watch_uploads_ingests_inbox(spark, tmp_path):
    workspace = CliWorkspace(spark, tmp_path)
    workspace("watch", "uploads", "--input", workspace.inbox)
    assert workspace.store.read("stage_results").count() == len(worked_race.RIDES)


def test_resumed_run_skips_finished_steps(store):
    calls = []

    def fail_once():
        calls.append("second")
        if len(calls) == 2:
            raise OSError("stopped")

    steps = {"first": lambda: calls.append("first"), "second": fail_once}
    with pytest.raises(OSError):
        run.run_steps(store, "monday", steps)
    assert store.snapshot().marks["run"]["steps"]["second"]["outcome"] == "failed"
    step_results = run.run_steps(store, "monday", steps)
    assert all(
        step["outcome"] == "finished" and step["seconds"] >= 0
        for step in step_results.values()
    )
    run.run_steps(store, "tuesday", steps)
    assert calls == ["first", "second", "second", "first", "second"]


def test_password_is_read_from_environment_and_hidden_from_repr(monkeypatch):
    # These are dummy credentials.
    monkeypatch.setenv("RACE_DB_PASSWORD", "not-a-real-password")
    settings = Settings(
        database={
            "url": "jdbc:example:races",
            "user": "jury",
            "password_env": "RACE_DB_PASSWORD",
        }
    )
    database = settings.open_database()
    assert database.options == {"user": "jury", "password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(database) + repr(settings)


def test_unknown_setting_raises(spark):
    with pytest.raises(ValueError, match="with_lap"):
        Settings(races=[{"race_id": 1, "with_lap": True}]).setup(spark)


def test_stores_extra_column_and_lists_report_no_longer_produced(
    spark, tmp_path, capsys
):
    workspace = CliWorkspace(spark, tmp_path)
    columns_toml = '[rules.result_columns]\nVerein = { name = "team" }\nLizenz = { name = "licence" }\n'
    workspace.settings.write_text(
        columns_toml + worked_race.SETTINGS_TOML, encoding="utf-8"
    )
    sheet = worked_race.make_timing_sheet("A")
    sheet[2].append("Verein")
    sheet[4].append("Guests")
    (workspace.inbox / "1/results/Ziel A ü.xlsx").write_bytes(build_workbook(sheet))
    assert workspace("run", "--input", workspace.inbox) == 0
    assert "Lizenz" in capsys.readouterr().out
    assert collect_sorted(
        workspace.store.read("stage_results").dropna(subset="team"), "bib"
    ) == [(1,)]
    assert workspace.title_and_leader("team") == ("Elite", "Beta")

    unknown_method_toml = worked_race.SETTINGS_TOML.replace(
        "season = 2024", 'season = 2024\nteam_method = "none"'
    )
    workspace.settings.write_text(unknown_method_toml, encoding="utf-8")
    assert workspace("report") == cli.EXIT_SOME_REJECTED
    assert "1/team.xlsx" in capsys.readouterr().out


def test_consolidate_records_rejected_sources_and_archive_can_be_ranked(
    spark, tmp_path
):
    workspace = CliWorkspace(spark, tmp_path)
    archive = tmp_path / "archive"
    worked_race.write_inbox(workspace.inbox, 2)
    # Simulate a corrupt upload.
    (workspace.inbox / "2/schedule/plan.xlsx").write_bytes(b"cut off")
    race = worked_race.make_race_data(spark)
    first_stage_tables = race.with_results(
        race.results.filter("stage = 'A'")
    ).by_table_name()
    for name, df in first_stage_tables.items():
        df.union(df.withColumn("race_id", df.race_id + 1)).write.parquet(
            f"{archive}/{name}.parquet"
        )
    for name in ("sheet_cells", "result_feed"):
        make_table_df(spark, name, []).write.parquet(f"{archive}/{name}.parquet")

    for _ in range(2):
        exit_code = workspace(
            "consolidate", "--input", workspace.inbox, "--archive", archive
        )
    assert exit_code == cli.EXIT_SOME_REJECTED
    rejected = collect_sorted(
        workspace.store.read("rejected_sources"), "race_id source outcome"
    )
    assert rejected == [(2, "workbooks", "unreadable")]
    workspace("sql", "SELECT race_id, results FROM overall_times WHERE bib = 1")
    assert collect_sorted(workspace.store.read("answer")) == [(1, 2), (2, 1)]

    workspace.settings.write_text(
        'scope = ["race_id"]\n' + worked_race.SETTINGS_TOML, encoding="utf-8"
    )
    assert workspace("rank", "--input", archive) == 0
    leaders = workspace.store.read("standings").filter(
        "report = 'individual_standings' AND pos = 1"
    )
    assert collect_sorted(leaders, "race_id entrant") == [(1, "1"), (2, "1")]
