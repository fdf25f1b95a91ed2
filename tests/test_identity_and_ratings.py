"""Compare the iterative algorithms with brute-force Python reference implementations."""

import math
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.support import data_folder, expected, make_df, open_duckdb, collect_sorted
from velotally import schemas
from velotally.models import identity, ratings
from velotally.plans.learning import queries


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, awkward_archive):
    return awkward_archive if request.param == "awkward" else data_folder("sf0.001")


def get_clusters(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    cluster_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if cluster_by_node[src] is not cluster_by_node[dst]:
            merged = cluster_by_node[src] | cluster_by_node[dst]
            cluster_by_node.update(dict.fromkeys(merged, merged))
    return cluster_by_node


def test_rider_identity_clusters(spark, folder):
    riders = (
        open_duckdb(folder)
        .sql("SELECT entry_id, uci_id, licence FROM riders")
        .fetchall()
    )
    ids = {
        entry: [(raw_id or "").replace(" ", "").upper() for raw_id in raw_ids]
        for entry, *raw_ids in riders
    }
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if any(x and x == y for x, y in zip(ids[a], ids[b]))
    ]
    expected_rows = [
        (
            entry,
            min(cluster),
            len(cluster),
            len({ids[member][0] for member in cluster} - {""}),
        )
        for entry, cluster in sorted(get_clusters(ids, edges).items())
    ]
    assert (
        collect_sorted(queries.rider_identity_clusters(spark, folder)) == expected_rows
    )


def plain(name: str) -> str:
    replacements = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss", " ": ""}
    return (
        unicodedata.normalize("NFC", name)
        .lower()
        .translate(str.maketrans(replacements))
    )


def one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_team_name_clusters(spark, folder):
    teams = open_duckdb(folder).sql(
        "SELECT team, list(race_id) FROM riders WHERE team IS NOT NULL GROUP BY 1"
    )
    races = dict(teams.fetchall())
    edges = [
        (a, b)
        for a, b in combinations(races, 2)
        if plain(a) == plain(b)
        or (set(races[a]) & set(races[b]) and one_edit_apart(plain(a), plain(b)))
    ]
    expected_rows = [
        (
            team,
            len(races[team]),
            min(names, key=lambda name: (-len(races[name]), name)),
            len(names),
        )
        for team, names in sorted(get_clusters(races, edges).items())
    ]
    assert collect_sorted(queries.team_name_clusters(spark, folder)) == expected_rows


def test_team_typos_match_only_within_race_and_exclude_transpositions(spark):
    entries = [
        (1, "Velo"),
        (1, "Velo"),
        (1, "Vel"),
        (2, "VEL"),
        (2, "Wel"),
        (3, "Velos"),
        (1, "Vleo"),
    ]
    clustered_df = identity.team_name_clusters(
        make_df(spark, schemas.RIDERS_SCHEMA, "race_id team", *entries)
    )
    canonical_names = dict(collect_sorted(clustered_df, "team standard_team"))
    assert canonical_names == dict.fromkeys(["Velo", "Vel", "VEL", "Wel"], "Velo") | {
        "Velos": "Velos",
        "Vleo": "Vleo",
    }


def test_rider_prestige(spark, folder):
    places_by_group = defaultdict(dict)
    for row in expected(open_duckdb(folder), "personal_results").to_pylist():
        if (row["place"] or 0) >= 1:
            places = places_by_group[row["race_id"], row["stage"], row["category"]]
            places[row["uci_id"]] = min(
                row["place"], places.get(row["uci_id"], math.inf)
            )
    index = {
        uci_id: i
        for i, uci_id in enumerate(sorted(set().union(*places_by_group.values())))
    }
    adjacency = np.zeros((len(index), len(index)))
    for places in places_by_group.values():
        winners, losers = (
            [index[p] for p in places if (places[p] == 1) == won]
            for won in (True, False)
        )
        adjacency[np.ix_(losers, winners)] += 1
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(index)
    )
    scores = np.full(len(index), 1 / len(index))
    for _ in range(20):
        scores = 0.15 / len(index) + 0.85 * scores @ transition_matrix

    uci_ids, in_degrees, prestige = zip(
        *collect_sorted(queries.rider_prestige(spark, folder))
    )
    assert (
        list(uci_ids) == list(index)
        and list(in_degrees) == adjacency.sum(axis=0).tolist()
    )
    assert prestige == pytest.approx(scores, rel=1e-9)


def test_rider_pace_ratings(spark, folder):
    finishes = [
        row
        for row in expected(open_duckdb(folder), "personal_results").to_pylist()
        if row["status"] is None
        and (row["laps"] or 0) > 0
        and (row["time_us"] or 0) > 0
    ]
    finish_counts = dict(sorted(Counter(row["uci_id"] for row in finishes).items()))
    courses = [(row["race_id"], row["stage"], row["category"]) for row in finishes]
    features = [*finish_counts, *set(courses)]
    design_matrix = [
        [feature in (row["uci_id"], course) for feature in features]
        for row, course in zip(finishes, courses)
    ]
    ridge_penalty = math.sqrt(10) * np.eye(len(finish_counts), len(features))
    log_paces = [math.log(row["time_us"] / row["laps"]) for row in finishes] + [
        0
    ] * len(finish_counts)
    coefficients = np.linalg.lstsq(
        np.vstack([design_matrix, ridge_penalty]), log_paces
    )[0]

    uci_ids, counts, factors = zip(
        *collect_sorted(queries.rider_pace_ratings(spark, folder))
    )
    assert list(zip(uci_ids, counts)) == list(finish_counts.items())
    assert factors == pytest.approx(
        np.exp(coefficients[: len(finish_counts)]), rel=1e-9
    )


@pytest.fixture
def two_races(spark):
    """Synthetic results for twelve riders in two two-stage races, also used as the roster."""
    return spark.sql(
        """SELECT id DIV 24 AS race_id, string(id DIV 12) AS stage, 'Elite' AS category,
                  id % 12 AS bib, id AS entry_id, string(id % 12) AS uci_id, 1 AS laps,
                  int(1 + (id + id DIV 12) % 12) AS place, 1000 + id * id % 97 AS time_us,
                  string(NULL) AS status FROM range(45)"""
    )


def test_extra_pace_iterations_do_not_shuffle_string_keys(two_races, shuffles):
    def count_string_shuffles(iterations: int) -> int:
        shuffles.clear()
        with pytest.raises(ArithmeticError):
            ratings.rider_pace_ratings(two_races, two_races, max_iterations=iterations)
        return sum(bool(columns & {"uci_id", "stage"}) for columns in shuffles)

    assert count_string_shuffles(2) == count_string_shuffles(1) > 0


def test_pace_ratings_are_independent_of_chunk_size(two_races, monkeypatch):
    baseline = dict(
        collect_sorted(
            ratings.rider_pace_ratings(two_races, two_races), "uci_id pace_factor"
        )
    )
    monkeypatch.setattr(ratings, "PARTY_SIZE", 2)
    chunked = dict(
        collect_sorted(
            ratings.rider_pace_ratings(two_races, two_races), "uci_id pace_factor"
        )
    )
    assert len(baseline) == 12 and chunked == pytest.approx(baseline, rel=1e-9)


def test_extra_prestige_iterations_do_not_shuffle_string_keys(two_races, shuffles):
    def count_string_shuffles(iterations: int) -> int:
        shuffles.clear()
        ratings.rider_prestige(two_races, two_races, iterations)
        return sum(bool(columns & {"uci_id", "stage"}) for columns in shuffles)

    assert count_string_shuffles(2) == count_string_shuffles(1) > 0
