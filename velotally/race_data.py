"""Container for the four input tables from which all standings are computed."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from velotally.rules import DEFAULT_RULES, Rules
from velotally.schemas import LOADED_RESULTS_SCHEMA

SCORED_TABLES = ("stage_results", "award_schedule", "award_placings", "riders")


@dataclass(frozen=True)
class RaceData:
    """Results, award schedule, award placings and roster for any number of races."""

    results: DataFrame
    schedule: DataFrame
    placings: DataFrame
    roster: DataFrame
    rules: Rules = DEFAULT_RULES

    @classmethod
    def read_by(
        cls, reader: Callable[[str], DataFrame], rules: Rules = DEFAULT_RULES
    ) -> "RaceData":
        """Read the four tables by name, dropping extra result columns, which scoring ignores."""
        results, *other_tables = map(reader, SCORED_TABLES)
        schema_columns = (
            name for name in results.columns if name in LOADED_RESULTS_SCHEMA.names
        )
        return cls(results.select(*schema_columns), *other_tables, rules=rules)

    def by_table_name(self) -> dict[str, DataFrame]:
        """Return the four DataFrames keyed by table name."""
        return dict(
            zip(
                SCORED_TABLES, (self.results, self.schedule, self.placings, self.roster)
            )
        )

    def with_results(self, results: DataFrame) -> "RaceData":
        """Return a copy with the results replaced."""
        return replace(self, results=results)

    def narrowed(self, row_filter: Callable[[DataFrame], DataFrame]) -> "RaceData":
        """Apply the same row filter, such as a race filter, to all four tables."""
        return RaceData(
            *map(row_filter, self.by_table_name().values()), rules=self.rules
        )
