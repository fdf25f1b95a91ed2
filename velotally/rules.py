"""Scoring rules that an organiser can configure."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from velotally.schemas import LOADED_RESULTS_SCHEMA

COLUMN_TYPES = ("text", "integer", "number", "duration")


@dataclass(frozen=True)
class ExtraColumn:
    """Target name and type of an extra timing sheet column.

    ``text`` is stored unchanged. An ``integer`` has up to 18 digits, and a ``number`` has up to 9
    plus an optional fractional part. A ``duration`` is converted to microseconds. Values that
    cannot be parsed become null.
    """

    name: str
    type: str = "text"

    def __post_init__(self):
        if (
            not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", self.name)
            or self.type not in COLUMN_TYPES
        ):
            raise ValueError(
                f"{self} needs a plain name and one of the types {COLUMN_TYPES}"
            )


@dataclass(frozen=True)
class Rules:
    """Configuration for parsing sheets and scoring races.

    Attributes:
        missing_time_s: Penalty time for a result with no recorded time, regardless of status.
        bonus_type: Award type whose credits are seconds deducted from a rider's time.
        bib_pattern: Regex that column B of a timing sheet must match to identify a rider row.
        match_award_type: Credit a placing only for the award type it was entered under. By default
            it earns every award scheduled for its lap and place.
        min_stages: Exclude riders with results on fewer stages from the overall times. By default
            a missed stage adds no time.
        full_teams_only: Exclude teams that do not meet their quota. By default they are ranked
            on the available times.
        result_headers: Mapping from timing sheet header aliases to standard headers, such as
            ``{"Platz": "Pos."}``.
        result_columns: Extra timing sheet columns to store, keyed by header. Each value is an
            :class:`ExtraColumn` or a mapping of its fields. Sheets may omit these columns.
    """

    missing_time_s: int = 32400
    bonus_type: str = "Zeit"
    bib_pattern: str = "[0-9]{1,3}"
    match_award_type: bool = False
    min_stages: int | None = None
    full_teams_only: bool = False
    result_headers: Mapping[str, str] = field(default_factory=dict)
    result_columns: Mapping[str, ExtraColumn] = field(default_factory=dict)

    def __post_init__(self):
        columns = {
            header: ExtraColumn(**column) if isinstance(column, Mapping) else column
            for header, column in self.result_columns.items()
        }
        names = [
            *LOADED_RESULTS_SCHEMA.names,
            *(column.name.lower() for column in columns.values()),
        ]
        if duplicates := {name for name in names if names.count(name) > 1}:
            raise ValueError(
                f"the results would have two columns named {sorted(duplicates)}"
            )
        object.__setattr__(self, "result_columns", columns)


DEFAULT_RULES = Rules()
