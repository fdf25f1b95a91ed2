"""Generate a small archive of synthetic edge-case rows.

Values are sampled from very small sets, so ties, duplicates, nulls and orphaned keys are common.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import SECOND_US, arrow_table, sheet_cells
from velotally.operators.placing_sheets import PLACING_HEADERS
from velotally.sources.archive import TABLE_SCHEMAS
from velotally.sources.roster_exports import EXPORT_FIELDS

RACE_IDS = [1, 1, 1, 2, 3, -4]
STAGES = ["A", "B", "a", "Ü 𠮷", "ｚ"]
CATEGORIES = ["Elite", "Elite", "U/17: [w]", "", "007"]
TYPES = ["Zeit", "Zeit", "Sprint", "zeit", "Berg", None]
NAMES = [
    "Ahl",
    " Ahl ",
    "",
    'O"x, y',
    "a\r\nb",
    "<&>_x0041_",
    "\\",
    "𠮷",
    "ｚ",
    "u\u0308",
    None,
]
TEAMS = ["Alpha", "Alpha", "alpha", "Alpha ", "", "𠮷", "ｚ", "B\x07&\n", None]
TIMES_US = [
    0,
    2 * SECOND_US,
    3600 * SECOND_US,
    3601 * SECOND_US,
    3602 * SECOND_US + 1,
    3603 * SECOND_US,
    9000 * SECOND_US,
    None,
]
BASE_TIMESTAMP = datetime(2024, 6, 1, 12, tzinfo=UTC)


def write_archive(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every archive table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def sample_rows(count: int, **choices) -> list[dict]:
        return [
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(count)
        ]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 5)
        return rng.sample(rows, len(rows))

    def add_ids(id_column: str, rows: list[dict]) -> list[dict]:
        return [{id_column: row_id, **row} for row_id, row in enumerate(rows)]

    key_choices = {"race_id": RACE_IDS, "stage": STAGES, "category": CATEGORIES}
    bibs = list(range(1, 15))
    laps = [0, 3, 7, 7, 7, 7, None]
    result_choices = {
        "bib": bibs,
        "laps": laps,
        "time_us": TIMES_US,
        "status": [None] * 12 + ["DNF", "DNS", "DSQ"],
    }
    award_choices = {**key_choices, "award_type": TYPES, "lap": [2, 5, None]}
    name_choices = {"first_name": NAMES, "last_name": NAMES}

    messages = sample_rows(
        400,
        **{
            **key_choices,
            **result_choices,
            "stage": STAGES[:3],
            "bib": [1, 2, 3, 14, 99],
            "time_us": TIMES_US[-3:],
        },
        msg_type=[
            "provisional",
            "provisional",
            "confirmed",
            "corrected",
            "withdrawn",
            "Withdrawn",
        ],
        sent_at=[
            BASE_TIMESTAMP + timedelta(minutes=15 * step, microseconds=offset_us)
            for step in range(60)
            for offset_us in (0, 1)
        ],
    )
    for message in messages:
        message["received_at"] = message["sent_at"] + timedelta(
            minutes=rng.choice([-1, 0, 10, 11, 720])
        )

    return {
        "races": [
            {
                "race_id": race_id,
                "race_name": "Tour",
                "season": season,
                "with_laps": race_id != 2,
                "team_method": method,
            }
            for race_id, season, method in [
                (1, 2021, "by_stage"),
                (2, 2022, "overall"),
                (3, 2024, "daily"),
                (9, 2025, "overall"),
            ]
        ],
        "race_stages": [
            {
                "race_id": race_id,
                "stage": stage,
                "stage_date": rng.choice(
                    [
                        date(2024, 6, 1),
                        date(2024, 6, 1),
                        date(2023, 6, 3),
                        date(2023, 6, 2),
                        None,
                    ]
                ),
                "file_name": rng.choice(["one.xlsx", "two.xlsx"]),
            }
            for race_id, stages in [(1, STAGES[:4]), (2, STAGES[:2]), (-4, STAGES[:1])]
            for stage in stages
        ],
        "stage_rules": [
            {
                "race_id": 1,
                "stage": stage,
                "stage_type": stage_type,
                "time_limit_pct": limit,
            }
            for stage, stage_type, limit in zip(
                STAGES, ["time_trial", "road", None], [10, 0, None]
            )
        ],
        "category_maps": [
            {"map_name": name, "label": label, "category": category}
            for name in ("results", "schedule", "roster")
            for label, category in [("Men", "Elite"), ("Girls", "U/17: [w]")]
        ],
        "team_quotas": [
            {"category": name, "quota": quota}
            for name, quota in [("Elite", 2), ("", 1), ("007", 0)]
        ],
        "riders": add_ids(
            "entry_id",
            sample_rows(
                150,
                **name_choices,
                race_id=RACE_IDS,
                bib=[*bibs[:-1], 50, None],
                transponder=[1, 2, 55, 56, None],
                team=TEAMS,
                rider_class=["Men", "men", " ", None],
                category=[*CATEGORIES, None],
                licence=["l 1", "L1", "7", " ", *[None] * 30],
                uci_id=["1", "2", "3", "4", "5", "6", "7", " 7", "", "𠮷", "ｚ", None],
                approved=["Ja", "ja", "Nein", None],
            ),
        ),
        "stage_results": add_duplicates(
            sample_rows(
                500,
                **key_choices,
                **result_choices,
                **name_choices,
                place=[0, 1, 1, 2, 3, 10, 11, None],
            )
        ),
        "award_schedule": add_duplicates(
            sample_rows(
                250,
                **{**award_choices, "category": [*CATEGORIES, None]},
                place=[1, 2],
                credit=[-1, 0, 3, 5, 90_000],
                unit=["s", None],
            )
        ),
        "award_placings": add_duplicates(
            sample_rows(
                300, **award_choices, place=[1, 2, 3, None], bib=[*bibs, 50, None]
            )
        ),
        "result_feed": add_duplicates(add_ids("msg_id", messages)),
        "sheet_cells": add_duplicates(_sheets(rng)),
        "roster_files": add_ids("export_id", _generate_exports(rng)),
    }


def _sheets(rng: random.Random) -> list[dict]:
    def blank_random_cells(rows: list[list]) -> list[list]:
        return [
            [
                rng.choice([None, "", " "]) if rng.random() < 0.02 else text
                for text in row
            ]
            for row in rows
        ]

    numbers = [
        "1",
        "2",
        "007",
        "55",
        "99",
        "1000",
        " 5",
        "5\n",
        "-",
        "١",
        "1234567890",
        None,
        None,
    ]

    def generate_timing_sheet() -> list[list]:
        headers = [
            "Pos.",
            "Nr.",
            *rng.sample(
                ["Name", "Vorname", "Anz.Rd.", "Gesamtzeit", "Name", "Club"], 6
            ),
        ]
        markers = ["Men", "Girls", "DNF", "DNS", "Guests"]
        durations = ["1:02:03", "100:00:00.5", "00:40:00.900", " ", None] * 12 + [
            "59:30",
            "1:02:03\n",
        ]
        choices_by_header = {
            "Gesamtzeit": durations,
            "Anz.Rd.": numbers,
            "Pos.": numbers + markers,
            "Nr.": numbers[:5] * 4 + numbers + markers,
        }
        rows = [
            (
                [None] * rng.randrange(3) + [rng.choice(markers)]
                if rng.random() < 0.3
                else [
                    rng.choice(choices_by_header.get(header, NAMES))
                    for header in headers
                ]
            )
            for _ in range(rng.choice([2, 14, 14]))
        ]
        rows.insert(rng.choice([0, 1, 2, 2, 9, 10]), headers)
        return rows

    def generate_schedule_sheet() -> list[list]:
        rows = [[None] * 21 for _ in range(12)]
        for block, stage in enumerate([*STAGES[:4], "A"]):
            top = rng.choice([0, 1, 1, 1, 1, 1, 4, 4, 5])
            left = 1 + 4 * block
            rows[top][left] = stage
            for column in range(left + 1, left + 4):
                scales = ["5-3", "2.5 s", "7", "none", "1" * 19, None]
                for offset, values in enumerate([TYPES, ["s", None], scales], start=1):
                    rows[top + offset][column] = rng.choice(values)
            for row in rows[top + 4 :]:
                row[left : left + 4] = [
                    rng.choice(numbers),
                    *rng.choices(["x", "xx", "X", " x", None, None], k=3),
                ]
        rows[0][0] = rng.choice(["Men", "Men", "Girls", "Guests", None])
        return rows

    def generate_placing_sheet() -> list[list]:
        headers = rng.sample([*PLACING_HEADERS, "position"], 6)
        entries = [
            [
                rng.choice(TYPES if header == "wertungstyp" else numbers)
                for header in headers
            ]
            for _ in range(9)
        ]
        return [
            [rng.choice(["A_Elite", "B_Elite", "_", "A_b_c", "A", None])],
            entries[0],
            headers,
            *entries[1:],
        ]

    sheet_specs = [
        ("results", "one.xlsx", generate_timing_sheet),
        ("results", "two.xlsx", generate_timing_sheet),
        ("schedule", "plan.xlsx", generate_schedule_sheet),
        ("placings", "filled.xlsx", generate_placing_sheet),
    ]
    cells = []
    for race_id in sorted(set(RACE_IDS)):
        for kind, file_name, generate_sheet in sheet_specs:
            sheets = [
                blank_random_cells(generate_sheet())
                for _ in range(6 if race_id == 1 else 1)
            ] + [[[""]]] * (race_id == 1)
            for index, rows in enumerate(sheets, start=1):
                cells += sheet_cells(
                    kind, rows, race_id=race_id, file_name=file_name, sheet_idx=index
                )
    return cells


def _generate_exports(rng: random.Random) -> list[dict]:
    def generate_record() -> dict:
        numeric_fields = {
            name: rng.choice([1, "01", 2, 3, 4, "x", " 4", 10**18, None])
            for name in list(EXPORT_FIELDS)[-3:]
        }
        rider_class = {"fahrer_kategorie": rng.choice(["Men", "men", None])}
        return (
            {name: rng.choice(NAMES) for name in EXPORT_FIELDS}
            | numeric_fields
            | rider_class
        )

    def to_csv(records: list[dict]) -> str:
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            delimiter=rng.choice(",,,,,,;"),
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        lines = [
            [*row.values(), "extra"][: rng.choice([13] * 9 + [0, 12, 14])]
            for row in records
        ]
        writer.writerows([list(EXPORT_FIELDS), *lines])
        return buffer.getvalue().rstrip(rng.choice(["", "\r\n"]))

    def to_json(records: list[dict]) -> str:
        text = json.dumps(
            records, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        return rng.choice(
            [text] * 9 + [text[:-1], text + " x", "{}", "[1]", "[null]", ""]
        )

    return [
        {
            "race_id": race_id,
            "file_name": f"_list ü 100% [{number}]: a+b/c.{file_format}",
            "file_format": file_format,
            "exported_at": BASE_TIMESTAMP + timedelta(microseconds=rng.randrange(3)),
            "content": serialize(
                [generate_record() for _ in range(rng.choice([0, 8, 8, 8, 8]))]
            ),
        }
        for race_id in range(-1, 8)
        for file_format, serialize in [("csv", to_csv), ("json", to_json)]
        for number in range(3)
    ]
