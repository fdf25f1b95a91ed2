"""Reference SQL definitions of the queries, in DuckDB's dialect.

They favour clarity over speed, and the tests validate the Spark results against them. A file
declares its dependencies in a first line of the form ``-- uses: a, b``. It may also use the
``duration_text(column)`` macro, which this module expands.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_DAYS_SQL = r"floor(\1 / 86400000000)::BIGINT"
_DURATION_TEXT_SQL = rf"""(
    CASE abs({_DAYS_SQL}) WHEN 0 THEN '' WHEN 1 THEN {_DAYS_SQL} || ' day, ' ELSE {_DAYS_SQL} || ' days, ' END
    || replace(strftime(make_timestamp(\1), '%-H:%M:%S.%f'), '.000000', ''))"""


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Build a self-contained SQL query over the archive's tables, with dependencies as CTEs."""
    sql_by_relation: dict[str, str] = {}

    def add_relation(relation: str) -> None:
        sql = _SQL_FILES[relation].read_text(encoding="utf-8")
        for line in re.findall(r"\A-- uses: (.*)", sql):
            for dependency in line.split(", "):
                add_relation(dependency)
        sql_by_relation.setdefault(
            relation, re.sub(r"duration_text\((\w+)\)", _DURATION_TEXT_SQL, sql)
        )

    add_relation(name)
    ctes = ",\n".join(
        f"{relation} AS (\n{sql})" for relation, sql in sql_by_relation.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
