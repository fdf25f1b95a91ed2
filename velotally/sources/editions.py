"""Versioned publishing of output files, such as result cards, replaced per race.

Each run writes an edition: a new version directory in the store. An index table maps each race to
its current edition and is updated only once the edition is complete. Readers therefore never see
partially written files, or stale files from a category that no longer exists.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.operators.columns import union_sources
from velotally.schemas import RACE_KEYS
from velotally.sources.store import Store
from velotally.sources.task_files import write_files


def publish_edition(
    store: Store, name: str, races_df: DataFrame, write_fn: Callable[[str], object]
) -> str:
    """Write an edition with ``write_fn``, make it current for ``races_df``, and return its path."""
    with store.commit() as commit:
        edition = commit.new_folder(name)
        write_fn(store.folder.make(edition))
        updates_df = (
            races_df.select(*RACE_KEYS).distinct().withColumn("edition", F.lit(edition))
        )
        commit.upsert(f"{name}_editions", updates_df, RACE_KEYS)
    return store.folder.path(edition)


def write_edition_pointers(
    store: Store, name: str, races_df: DataFrame, edition_path: str
) -> None:
    """Write each race's edition directory to a pointer file at a fixed path, ``<race_id>/<name>.txt``."""
    race_id = F.col("race_id").cast("string")
    pointers_df = (
        races_df.select(*RACE_KEYS)
        .distinct()
        .select(
            F.concat(race_id, F.lit(f"/{name}.txt")).alias("name"),
            F.concat(F.lit(f"{edition_path}/race_id="), race_id, F.lit("\n")).alias(
                "content"
            ),
        )
    )
    write_files(pointers_df, store.folder.uri)


def read_editions(
    store: Store, name: str, read_fn: Callable[[str], DataFrame]
) -> DataFrame:
    """Read the current edition of every race.

    ``read_fn`` loads a directory into a DataFrame with a ``race_id`` column.
    """
    index_df = store.read(f"{name}_editions")
    editions = [row.edition for row in index_df.select("edition").distinct().collect()]
    if not editions:
        return read_fn(store.folder.make("empty"))
    return union_sources(
        *(
            read_fn(store.folder.path(edition)).join(
                index_df.filter(F.col("edition") == edition), RACE_KEYS, "left_semi"
            )
            for edition in editions
        )
    )
