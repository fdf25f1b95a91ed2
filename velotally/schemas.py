"""Table schemas and join keys.

Bibs, transponders and stage labels are scoped to a single race, so every key starts with
``race_id``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RACE_KEYS = ["race_id"]
RIDER_KEYS = ["race_id", "bib"]
STAGE_KEYS = ["race_id", "stage"]
RESULT_KEYS = ["race_id", "stage", "bib"]
STAGE_CATEGORY_KEYS = ["race_id", "stage", "category"]
CLASSIFICATION_KEYS = ["race_id", "category"]
COMPETITION_KEYS = ["race_id", "category", "award_type"]
TEAM_KEYS = ["race_id", "category", "team"]
AWARD_SLOT_KEYS = ["race_id", "stage", "category", "lap", "place"]
FILE_KEYS = ["race_id", "file_name"]
SHEET_KEYS = ["race_id", "file_name", "sheet_idx"]

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RACES_SCHEMA = _table(
    race_id=_LONG,
    race_name=_TEXT,
    season=_INT,
    with_laps=BooleanType(),
    team_method=_TEXT,
)
RACE_STAGES_SCHEMA = _table(
    race_id=_LONG, stage=_TEXT, stage_date=DateType(), file_name=_TEXT
)
STAGE_RULES_SCHEMA = _table(
    race_id=_LONG, stage=_TEXT, stage_type=_TEXT, time_limit_pct=_INT
)
CATEGORY_MAPS_SCHEMA = _table(map_name=_TEXT, label=_TEXT, category=_TEXT)
TEAM_QUOTAS_SCHEMA = _table(category=_TEXT, quota=_INT)

ROSTER_FILES_SCHEMA = _table(
    export_id=_LONG,
    race_id=_LONG,
    file_name=_TEXT,
    file_format=_TEXT,
    exported_at=_TIME,
    content=_TEXT,
)
WORKBOOK_FILES_SCHEMA = _table(
    upload_id=_LONG,
    race_id=_LONG,
    file_name=_TEXT,
    book_kind=_TEXT,
    uploaded_at=_TIME,
    content=BinaryType(),
)
SHEET_CELLS_SCHEMA = _table(
    race_id=_LONG,
    file_name=_TEXT,
    book_kind=_TEXT,
    sheet_idx=_INT,
    sheet_name=_TEXT,
    row_no=_INT,
    col_no=_INT,
    cell_text=_TEXT,
    cell_kind=_TEXT,
)

RIDERS_SCHEMA = _table(
    entry_id=_LONG,
    race_id=_LONG,
    bib=_LONG,
    transponder=_LONG,
    first_name=_TEXT,
    last_name=_TEXT,
    team=_TEXT,
    rider_class=_TEXT,
    category=_TEXT,
    licence=_TEXT,
    uci_id=_TEXT,
    birthday=_TEXT,
    email=_TEXT,
    mailing_list=_TEXT,
    approved=_TEXT,
)
STAGE_RESULTS_SCHEMA = _table(
    race_id=_LONG,
    stage=_TEXT,
    category=_TEXT,
    place=_INT,
    bib=_LONG,
    last_name=_TEXT,
    first_name=_TEXT,
    laps=_INT,
    time_us=_LONG,
    status=_TEXT,
)
AWARD_SCHEDULE_SCHEMA = _table(
    race_id=_LONG,
    stage=_TEXT,
    category=_TEXT,
    award_type=_TEXT,
    lap=_INT,
    place=_INT,
    credit=_LONG,
    unit=_TEXT,
)
AWARD_PLACINGS_SCHEMA = _table(
    race_id=_LONG,
    stage=_TEXT,
    category=_TEXT,
    award_type=_TEXT,
    lap=_INT,
    place=_INT,
    bib=_LONG,
)
RESULT_FEED_SCHEMA = _table(
    msg_id=_LONG,
    race_id=_LONG,
    stage=_TEXT,
    category=_TEXT,
    bib=_LONG,
    msg_type=_TEXT,
    laps=_INT,
    time_us=_LONG,
    status=_TEXT,
    sent_at=_TIME,
    received_at=_TIME,
)

# Loaded tables include lineage columns giving each row's position in its source file.
LOADED_RIDERS_SCHEMA = StructType([*RIDERS_SCHEMA, *_table(record_no=_INT)])
LOADED_RESULTS_SCHEMA = _table(
    race_id=_LONG,
    stage=_TEXT,
    sheet_idx=_INT,
    row_no=_INT,
    category=_TEXT,
    place=_INT,
    bib=_LONG,
    last_name=_TEXT,
    first_name=_TEXT,
    laps=_INT,
    time_text=_TEXT,
    time_us=_LONG,
    status=_TEXT,
)
LOADED_PLACINGS_SCHEMA = _table(
    race_id=_LONG,
    file_name=_TEXT,
    sheet_idx=_INT,
    row_no=_INT,
    stage=_TEXT,
    category=_TEXT,
    award_type=_TEXT,
    lap=_INT,
    place=_INT,
    bib=_LONG,
)


def conform_to_schema(
    df: DataFrame, schema: StructType, *extra_columns: Column
) -> DataFrame:
    """Select and cast the schema's columns in schema order, followed by ``extra_columns``."""
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in schema), *extra_columns
    )


def conform_with_nulls(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply :func:`conform_to_schema`, filling missing columns with nulls."""
    missing_columns = {
        name: F.lit(None) for name in schema.names if name not in df.columns
    }
    return conform_to_schema(
        df.withColumns(missing_columns) if missing_columns else df, schema
    )
