"""Look up riders in the roster by bib or transponder.

Numbers can be reissued and riders can register twice, so every lookup first deduplicates the roster
to the latest registration per number. This prevents join fan-out. A bib matches only one rider's
results, so that join needs no skew handling and reuses the deduplication shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators.joins import attach
from velotally.schemas import RACE_KEYS, RIDER_KEYS


def get_latest_registrations(
    roster: DataFrame, columns: Sequence[str], key_column: str = "bib"
) -> DataFrame:
    """Return ``columns`` of the latest registration per race and ``key_column`` (bib or transponder).

    The latest registration has the highest ``entry_id``. For a roster loaded from a file, the
    highest ``record_no`` breaks ties between equal or null ids.
    """
    valid_df = roster.filter(F.col(key_column).isNotNull())
    if not columns:
        return valid_df.select(*RACE_KEYS, key_column).distinct()
    sort_key = (
        F.struct("entry_id", "record_no")
        if "record_no" in roster.columns
        else "entry_id"
    )
    return (
        valid_df.groupBy(*RACE_KEYS, key_column)
        .agg(F.max_by(F.struct(*columns), sort_key).alias("entry"))
        .select(*RACE_KEYS, key_column, "entry.*")
    )


def attach_roster(
    df: DataFrame, roster: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Inner join roster columns on race and bib, dropping rows with an unregistered bib."""
    return df.join(get_latest_registrations(roster, columns), RIDER_KEYS)


def flag_registered(
    df: DataFrame, roster: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Left join roster columns on race and bib, and add a ``registered`` flag."""
    registrations = get_latest_registrations(roster, columns).withColumn(
        "registered", F.lit(True)
    )
    return attach(df, registrations, RIDER_KEYS, "left").fillna({"registered": False})


def attach_person_id(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Add ``uci_id``, which identifies a person across races, and drop rows without one."""
    return attach_roster(df, roster, ["uci_id"]).filter(F.col("uci_id").isNotNull())


def resolve_bib(placings: DataFrame, roster: DataFrame) -> DataFrame:
    """Fill in a missing bib by transponder lookup. An existing bib always takes precedence.

    ``resolved`` is false if there is no bib and the transponder matches no rider in the race.
    """
    transponder_lookup = get_latest_registrations(
        roster, ["bib"], "transponder"
    ).select(*RACE_KEYS, "transponder", F.struct("bib").alias("owner"))
    return (
        attach(placings, transponder_lookup, [*RACE_KEYS, "transponder"], "left")
        .withColumn("resolved", F.col("bib").isNotNull() | F.col("owner").isNotNull())
        .withColumn("bib", F.coalesce("bib", "owner.bib"))
        .drop("owner")
    )
