"""Compare sketch estimates with exact results on enough synthetic rows to force approximation."""

import math

import duckdb
import pytest

from tests.awkward import write_archive
from tests.support import open_duckdb
from velotally.plans.careers import queries


@pytest.fixture(scope="module", params=["crowded", "awkward"])
def folder(request, tmp_path_factory, awkward_archive):
    if request.param == "awkward":
        return awkward_archive
    archive_dir = write_archive(tmp_path_factory.mktemp("crowded"), {})
    sql_by_table = {
        "races": "SELECT range AS race_id, (2020 + range)::INT AS season FROM range(4)",
        "riders": """
            SELECT range AS entry_id, range % 4 AS race_id, 'c' || range % 3 AS category,
                   'p' || (range % 4 * 30000 + hash(range) % 80000) AS uci_id,
                   't' || floor(pow(200000, hash(range, 1) % 100000 / 100000)) AS team
            FROM range(300000)""",
        "stage_results": """
            SELECT 1::BIGINT AS race_id, 'A' AS stage, 'c' || range % 2 AS category,
                   pow(hash(range) % 90000, 2)::BIGINT AS time_us
            FROM range(200000)""",
    }
    for name, query in sql_by_table.items():
        duckdb.sql(query).write_parquet(f"{archive_dir}/{name}.parquet")
    return archive_dir


def test_distinct_riders(spark, folder):
    exact = open_duckdb(folder).sql(
        """SELECT season, category, count(*), count(DISTINCT uci_id)
           FROM riders JOIN races USING (race_id)
           WHERE uci_id IS NOT NULL AND category IS NOT NULL GROUP BY CUBE (season, category)"""
    )
    estimates = {
        (row.season, row.category): row
        for row in queries.approx_distinct_riders(spark, folder).collect()
    }
    assert len(estimates) == len(exact.fetchall())
    for season, category, entries, distinct_riders in exact.fetchall():
        row = estimates[season, category]
        grouping_columns = [
            name
            for name, value in [("season", season), ("category", category)]
            if value is not None
        ]
        assert (row.level, row.entries) == (
            "_".join(grouping_columns) or "total",
            entries,
        )
        assert row.people == pytest.approx(distinct_riders, rel=0.05)


def test_time_quantiles(spark, folder):
    times_by_group = {}
    for row in (
        open_duckdb(folder)
        .sql("FROM stage_results ORDER BY time_us")
        .to_arrow_table()
        .to_pylist()
    ):
        if row.get("status") is None and row["time_us"] is not None:
            times_by_group.setdefault(
                (row["race_id"], row["stage"], row["category"]), []
            ).append(row["time_us"])
    estimates = queries.approx_time_quantiles(spark, folder).collect()
    assert {row[:4] for row in estimates} == {
        (*key, len(times)) for key, times in times_by_group.items()
    }
    for row in estimates:
        times, size = times_by_group[row[:3]], row.finishers
        for quantile, estimate in zip([0.1, 0.5, 0.9], row[4:], strict=True):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = math.ceil((quantile + 0.01) * size)
            assert times[min_rank - 1] <= estimate <= times[max_rank - 1]


def test_frequent_teams(spark, folder):
    exact = dict(
        open_duckdb(folder)
        .sql("SELECT team, count(*) FROM riders WHERE team IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    estimates = dict(queries.approx_frequent_teams(spark, folder).collect())
    total = sum(exact.values())
    assert (
        set()
        < {team for team, entries in exact.items() if entries >= 0.005 * total}
        <= set(estimates)
    )
    for team, estimate in estimates.items():
        assert exact[team] >= 0.0025 * total >= abs(estimate - exact[team])


def test_season_retention(spark, folder):
    exact = open_duckdb(folder).sql(
        """SELECT season, list(uci_id) FROM riders JOIN races USING (race_id)
           WHERE uci_id IS NOT NULL GROUP BY 1"""
    )
    riders_by_season = {season: set(ids) for season, ids in exact.fetchall()}
    estimates = queries.approx_season_retention(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (a, b) for a in riders_by_season for b in riders_by_season if a < b
    )
    for row in estimates:
        earlier = riders_by_season[row.from_season]
        later = riders_by_season[row.to_season]
        assert row.people == pytest.approx(len(earlier), rel=0.05)
        assert 0 <= row.returning <= row.people
        assert row.returning == pytest.approx(
            len(earlier & later), abs=0.05 * len(earlier | later)
        )
