"""TOML settings file for the CLI. See the README for a complete example."""

import os
import tomllib
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from velotally.jobs.run import SETUP_TABLES, RaceSetup
from velotally.rules import Rules
from velotally.session import build_session
from velotally.sources.archive import TABLE_SCHEMAS, read_table
from velotally.sources.database import Database
from velotally.sources.workbook_export import Margins

_RACE_DEFAULTS = {"with_laps": False, "team_method": "overall"}


@dataclass(frozen=True)
class Settings:
    """Parsed settings, with one attribute per top-level key of the file.

    Attributes:
        setup_folder: Folder containing ``races``, ``race_stages``, ``category_maps`` and
            ``team_quotas`` as Parquet. Used as a fallback for tables not defined inline.
        roster_formats: Accepted roster export formats. Each race's latest export in any of
            these formats is loaded.
        scope: Columns that identify a race for ``rank``. An empty list means a single race.
        spark: Spark session config, optionally including ``master``.
        rules: Fields of :class:`Rules`.
        margins: Fields of :class:`Margins`.
        database: The JDBC ``url`` and options. ``password_env`` names the environment variable
            that holds the password.
        races: One entry per race, with its ``races`` row and a list of ``stages``.
        category_maps: Label-to-category mappings, keyed by map name.
        team_quotas: Number of riders that count toward a team's total, keyed by category.
    """

    setup_folder: str | None = None
    roster_formats: list[str] = field(default_factory=lambda: ["csv"])
    scope: list[str] = field(default_factory=lambda: ["race_id"])
    spark: dict = field(default_factory=dict)
    rules: dict = field(default_factory=dict)
    margins: dict = field(default_factory=dict)
    database: dict = field(default_factory=dict, repr=False)
    races: list[dict] = field(default_factory=list)
    category_maps: dict = field(default_factory=dict)
    team_quotas: dict = field(default_factory=dict)

    @classmethod
    def read(cls, path: str) -> "Settings":
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))

    def session(self) -> SparkSession:
        config = dict(self.spark)
        return build_session(config.pop("master", None), config)

    def setup(self, spark: SparkSession) -> RaceSetup:
        return RaceSetup(
            *(self._table(spark, name) for name in SETUP_TABLES),
            rules=Rules(**self.rules),
            margins=Margins(**self.margins),
            roster_formats=self.roster_formats,
        )

    def open_database(self) -> Database:
        options = dict(self.database)
        if "url" not in options:
            raise ValueError("the settings have no [database] section with a url")
        if "password_env" in options:
            options["password"] = os.environ[options.pop("password_env")]
        url = options.pop("url")
        connections = options.pop("connections", Database.connections)
        return Database(url, options, connections)

    def _table(self, spark: SparkSession, name: str) -> DataFrame:
        rows = self._spelled_out()[name]
        if not rows and self.setup_folder:
            return read_table(spark, self.setup_folder, name)
        schema = TABLE_SCHEMAS[name]
        if unknown_keys := {key for row in rows for key in row} - {
            *schema.names,
            "stages",
        }:
            raise ValueError(f"unknown settings for {name}: {sorted(unknown_keys)}")
        return spark.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )

    def _spelled_out(self) -> dict[str, list[dict]]:
        return {
            "races": [{**_RACE_DEFAULTS, **race} for race in self.races],
            "race_stages": [
                {"race_id": race["race_id"], **stage}
                for race in self.races
                for stage in race.get("stages", [])
            ],
            "category_maps": [
                {"map_name": name, "label": label, "category": category}
                for name, entries in self.category_maps.items()
                for label, category in entries.items()
            ],
            "team_quotas": [
                {"category": category, "quota": quota}
                for category, quota in self.team_quotas.items()
            ],
        }
