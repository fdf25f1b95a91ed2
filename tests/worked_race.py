"""A synthetic two-stage race with hand-computed standings, as DataFrames and as input files."""

from pathlib import Path

from tests.support import SECOND_US, make_df
from tests.xlsx import build_workbook
from velotally import RaceData, schemas
from velotally.operators.placing_sheets import PLACING_HEADERS
from velotally.operators.result_sheets import RESULT_HEADERS
from velotally.sources.roster_exports import EXPORT_FIELDS

TEAMS = {1: "Alpha", 2: "Alpha", 3: "Alpha", 4: "Beta", 5: "Beta", 6: "Gamma"}
# (stage, bib, laps, seconds, status). Bib 7 is not in the roster and has no stage B result.
RIDES = [
    ("A", 1, 20, 3600, None),
    ("A", 4, 20, 3605, None),
    ("A", 2, 20, 3610, None),
    ("A", 5, 20, 3630, None),
    ("A", 7, 20, 3640, None),
    ("A", 3, 19, 3620, None),
    ("A", 6, None, None, "DNS"),
    ("B", 3, 10, 1800, None),
    ("B", 4, 10, 1817, None),
    ("B", 2, 10, 1820, None),
    ("B", 1, 10, 1840, None),
    ("B", 6, 10, 1850, None),
    ("B", 5, 5, 900, "DNF"),
]
AWARD_MATRIX = [
    ["Elite race"],
    ["A", None, None, None, "B"],
    [None, "Sprint", "Zeit", None, None, "Sprint", "Zeit"],
    [None, "pts", "s", None, None, "pts", "s"],
    [None, "5-3", "3/2", None, None, "5, 3", "3s 2s"],
    [5, "X", None, None, 5, None, "x"],
    [10, "x", "x", None, 8, "x"],
]
SCHEDULE = [
    (stage, award_type, lap, place, credit)
    for stage, award_type, lap in [
        ("A", "Sprint", 10),
        ("A", "Zeit", 10),
        ("B", "Sprint", 8),
        ("B", "Zeit", 5),
    ]
    for place, credit in enumerate(
        [5, 3] if award_type == "Sprint" else [3, 2], start=1
    )
]
# (stage, lap, award_type, place, bib, transponder). Transponder 55 belongs to bib 5.
PLACINGS = [
    ("A", 10, "Sprint", 1, 1, None),
    ("A", 10, "Sprint", 2, 4, None),
    ("A", 10, "Zeit", 1, 1, None),
    ("A", 10, "Zeit", 2, None, None),
    ("B", 5, "Zeit", 1, None, 55),
    ("B", 5, "Zeit", 2, 7, None),
    ("B", 8, "Sprint", 1, 4, None),
    ("B", 8, "Sprint", 2, 2, None),
]
EXPECTED_INDIVIDUAL_STANDINGS = [
    (7, 3640),
    (5, 4527),
    (3, 5420),
    (4, 5420),
    (2, 5430),
    (1, 5434),
    (6, 34250),
]

SETTINGS_TOML = """
[margins]
top = 1.6

[team_quotas]
Elite = 2

[category_maps]
results = { "Elite Männer" = "Elite" }
schedule = { "Elite race" = "Elite" }
roster = { Amateur = "Elite" }

[[races]]
race_id = 1
race_name = "Two Days"
season = 2024
stages = [
    { stage = "A", stage_date = 2024-06-01, file_name = "Ziel A ü.xlsx" },
    { stage = "B", stage_date = 2024-06-02, file_name = "Ziel B ü.xlsx" },
]
"""


def make_race_data(spark) -> RaceData:
    common_values = {"race_id": 1, "category": "Elite"}
    rides = [
        (stage, bib, laps, seconds and seconds * SECOND_US, status)
        for stage, bib, laps, seconds, status in RIDES
    ]
    placings = [(*entry[:4], entry[4] or 5) for entry in PLACINGS if any(entry[4:])]
    return RaceData(
        make_df(
            spark,
            schemas.STAGE_RESULTS_SCHEMA,
            "stage bib laps time_us status",
            *rides,
            **common_values,
        ),
        make_df(
            spark,
            schemas.AWARD_SCHEDULE_SCHEMA,
            "stage award_type lap place credit",
            *SCHEDULE,
            **common_values,
        ),
        make_df(
            spark,
            schemas.AWARD_PLACINGS_SCHEMA,
            "stage lap award_type place bib",
            *placings,
            **common_values,
        ),
        make_df(
            spark,
            schemas.RIDERS_SCHEMA,
            "entry_id bib team",
            *((bib, bib, team) for bib, team in TEAMS.items()),
            **common_values,
        ),
    )


def make_timing_sheet(stage: str) -> list[list]:
    rows = [[f"Stage {stage}"], [], list(RESULT_HEADERS), ["Elite Männer"]]
    for place, (_, bib, laps, seconds, status) in enumerate(
        (ride for ride in RIDES if ride[0] == stage), start=1
    ):
        time_text = (
            seconds and f"{seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}"
        )
        rows.append([status or place, bib, f"L{bib}", f"F{bib}", laps, time_text])
    return rows


def write_inbox(folder: Path, race_id: int = 1) -> None:
    """Write the race's input files in the inbox directory layout that race officials use."""
    riders = [
        f"F{bib},L{bib},{team},,,Amateur,,,,Ja,{bib},{55 if bib == 5 else bib},{bib}"
        for bib, team in TEAMS.items()
    ]
    award_sheets = [
        [
            [f"{stage}_Elite"],
            [],
            list(PLACING_HEADERS),
            *(entry[1:] for entry in PLACINGS if entry[0] == stage),
        ]
        for stage in "AB"
    ]
    files = {
        "csv/riders.csv": "\n".join([",".join(EXPORT_FIELDS), *riders]).encode(),
        "schedule/plan.xlsx": build_workbook(AWARD_MATRIX),
        "placings/filled.xlsx": build_workbook(*award_sheets),
        **{
            f"results/Ziel {stage} ü.xlsx": build_workbook(make_timing_sheet(stage))
            for stage in "AB"
        },
    }
    for name, content in files.items():
        path = folder / str(race_id) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
