from datetime import timedelta
from fractions import Fraction
from math import floor

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import SECOND_US, make_df
from velotally.functions import arithmetic, durations, names, text

few_large_examples = settings(max_examples=8, deadline=None, database=None)


def apply(spark, function, data_type: str, values) -> list:
    df = make_df(spark, f"value {data_type}", "value", *((value,) for value in values))
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@few_large_examples
@given(st.lists(st.integers(-(10**13), 10**13), min_size=50, max_size=200))
@example(
    [
        0,
        1,
        -3 * SECOND_US,
        3723_500_000,
        86400 * SECOND_US,
        -86400 * SECOND_US,
        172800 * SECOND_US,
    ]
)
def test_duration_text_matches_timedelta_format(spark, values):
    expected = [str(timedelta(microseconds=value)) for value in values]
    assert apply(spark, durations.duration_text, "long", [*values, None]) == [
        *expected,
        None,
    ]


def test_duration_us_parses_only_well_formed_times(spark):
    valid = {
        "1:02:03": 3723 * SECOND_US,
        "0:30:00.5": 1800_500_000,
        "100:00:00.000001": 360000 * SECOND_US + 1,
    }
    malformed = [
        "59:30",
        "1:60:00",
        "1:02:03,5",
        "1:02:03.",
        "1:02:03.1234567",
        " 1:02:03",
        "1:02:03\n",
        "12",
        "",
        None,
    ]
    cases = valid | dict.fromkeys(malformed)
    assert apply(spark, durations.duration_us, "string", cases) == list(cases.values())


def test_whole_number_parses_only_ascii_digits(spark):
    cases = {"007": 7, "9" * 9: 999_999_999} | dict.fromkeys(
        ["9" * 10, "-1", "1.0", " 1", "1\n", "١", ""]
    )
    assert apply(spark, text.whole_number, "string", cases) == list(cases.values())


@few_large_examples
@given(
    st.lists(
        st.tuples(
            st.integers(-(10**11), 10**11), st.integers(0, 99), st.integers(1, 99)
        ),
        min_size=50,
    )
)
@example([(1, 1, 2), (-1, 1, 2), (3, 1, 2), (1, 1, 3)])
def test_scaling_rounds_half_up(spark, cases):
    df = make_df(spark, "a long, b int, c int", "a b c", *cases)
    scaled = df.select(arithmetic.scale_half_up(*map(F.col, "abc"))).collect()
    assert [row[0] for row in scaled] == [
        floor(Fraction(a * b, c) + Fraction(1, 2)) for a, b, c in cases
    ]


def test_spelling_variants_normalise_to_same_value(spark):
    variants = ["RV Grüße", "rv grüsse", " RVGRUESSE ", "RV GRÜẞE"]
    assert set(apply(spark, names.plain_form, "string", variants)) == {"rvgruesse"}
    assert set(apply(spark, names.match_form, "string", variants)) == {"rvgruesse"}
    assert apply(spark, names.clean_id, "string", ["lz 1ä", "  ", None]) == [
        "LZ1ä",
        None,
        None,
    ]
