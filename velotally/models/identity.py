"""Entity resolution for riders and teams that appear under different ids and spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.functions.names import clean_id, plain_form
from velotally.operators.components import connected_components, link_by_shared_value
from velotally.operators.joins import attach
from velotally.schemas import RACE_KEYS
from velotally.sources.scratch import materialize


def rider_identity_clusters(roster: DataFrame) -> DataFrame:
    """Assign a common ``person_id`` to registrations connected by a shared UCI id or licence.

    Graph nodes are ids rather than registrations, so even a heavily skewed id that covers a third
    of the roster is a single node.
    """
    ids = roster.select(
        "entry_id",
        F.concat(F.lit("id:"), clean_id(F.col("uci_id"))).alias("uci_id"),
        F.concat(F.lit("licence:"), clean_id(F.col("licence"))).alias("licence"),
    )
    components = connected_components(ids.select("uci_id", "licence").dropna())
    nodes = ids.withColumn(
        "node", F.coalesce("uci_id", "licence", F.col("entry_id").cast("string"))
    )
    entries = attach(nodes, components, ["node"], "left").select(
        "entry_id", "uci_id", F.coalesce("root", "node").alias("person")
    )
    clusters = entries.groupBy("person").agg(
        F.min("entry_id").alias("person_id"),
        F.count("*").alias("entries"),
        F.count_distinct("uci_id").alias("uci_ids"),
    )
    return attach(entries, clusters, ["person"]).select(
        "entry_id", "person_id", "entries", "uci_ids"
    )


def team_name_clusters(roster: DataFrame) -> DataFrame:
    """Map each team name spelling to ``standard_team``, the most frequent one in its cluster.

    Names are linked if their normalized forms are equal, or one edit apart within the same race.
    """
    team_entries = roster.select(*RACE_KEYS, "team").dropna()
    team_names = team_entries.groupBy("team").agg(F.count("*").alias("entries"))
    team_names = materialize(team_names.withColumn("node", plain_form(F.col("team"))))
    race_teams = (
        team_entries.distinct().join(team_names, "team").select(*RACE_KEYS, "node")
    )
    race_patterns = race_teams.join(
        _find_shared_edit_patterns(team_names.select("node").distinct()), "node"
    )
    components = connected_components(
        link_by_shared_value(race_patterns, [*RACE_KEYS, "pattern"], "node")
    )

    members = team_names.join(components, "node", "left").withColumn(
        "cluster", F.coalesce("root", "node")
    )
    clusters = members.groupBy("cluster").agg(
        F.min(F.struct(-F.col("entries"), "team"))["team"].alias("standard_team"),
        F.count("*").alias("spellings"),
    )
    return attach(members, clusters, ["cluster"]).select(
        "team", "entries", "standard_team", "spellings"
    )


def _find_shared_edit_patterns(normalized_names: DataFrame) -> DataFrame:
    """Return the wildcard patterns that each normalized name shares with another name.

    A pattern has one wildcard that matches zero or one character. Two names are at edit distance 1
    if and only if they share a pattern, which avoids pairwise comparison. Patterns are stored as
    digests because a name produces two per character.
    """
    name, position = F.col("node"), F.col("at")
    suffix = F.substring(name, position + F.col("width") + 1, F.length(name))
    patterns = (
        normalized_names.withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.length(name)))
        )
        .withColumn("width", F.explode(F.lit([0, 1])))
        .filter(position + F.col("width") <= F.length(name))
        .select(
            "node",
            F.unhex(
                F.md5(F.concat_ws(":", position, F.left(name, position), suffix))
            ).alias("pattern"),
        )
    )
    shared_patterns = patterns.groupBy("pattern").count().filter(F.col("count") > 1)
    return patterns.join(shared_patterns, "pattern", "left_semi")
