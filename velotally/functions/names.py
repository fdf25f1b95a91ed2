"""Normalize names and IDs so that spelling variants compare equal."""

from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard ASCII transliterations of German umlauts and sharp s.
_TRANSLITERATIONS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}


def clean_id(text: Column) -> Column:
    """Remove spaces from an ID and uppercase its ASCII letters, returning null if it is empty."""
    return F.nullif(
        F.translate(text, ascii_lowercase + " ", ascii_uppercase), F.lit("")
    )


def plain_form(name: Column) -> Column:
    """Normalize a name to lowercase NFC, remove spaces and transliterate umlauts.

    Spark has no Unicode normalization, so that step is a pandas UDF. Apply it to distinct names.
    """

    @F.pandas_udf("string")
    def normalize_and_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return _transliterate(normalize_and_lowercase(name), {**_TRANSLITERATIONS, " ": ""})


def match_form(name: Column) -> Column:
    """Build a coarser match key of only lowercase letters and digits, without a Python UDF."""
    transliterated = _transliterate(
        F.lower(name), {**_TRANSLITERATIONS, "\N{COMBINING DIAERESIS}": "e"}
    )
    return F.nullif(F.regexp_replace(transliterated, r"[^\p{L}\p{N}]", ""), F.lit(""))


def _transliterate(text: Column, replacements: dict[str, str]) -> Column:
    for char, replacement in replacements.items():
        text = F.replace(text, F.lit(char), F.lit(replacement))
    return text
