"""Helpers for building small test corpora. All words, including the toxic ones, are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df
from velotally.llm.queries import definition

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
TOXIC_WORDS = ["grobnik", "zarnfool", "quxhead"]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "id_hash",
    "variant",
    "count",
    "score",
    "spans",
    "fingerprint",
    "keep",
    "term",
    "pos",
    "size",
    "copies",
    "weight",
    "origin",
    "path",
    "slot",
    "bucket",
    "findings",
    "word",
    "row",
    "a.b",
]


def random_text(seed: object, n_words: int, alphabet: str = "abdeilmnost") -> str:
    """Generate a text of random words, each two to four letters long."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def random_toxic_text(seed: object, n_words: int) -> str:
    """Generate a random text with three of its words replaced by toxic words."""
    rng = random.Random(str(seed))
    tokens = random_text(seed, n_words).split()
    for index in rng.sample(range(n_words), 3):
        tokens[index] = rng.choice(TOXIC_WORDS)
    return " ".join(tokens)


def documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        "doc_id text",
        *enumerate(texts),
        lang="xx",
        source="web",
    )


LONG_TEXT = random_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, random_text(1, 40), "xx", "web"),
    (1, random_text(1, 40), "xx", "web"),
    (1, random_text("same id", 30), "xx", "web"),
    (2, None, None, None),
    (3, "", "xx", "books"),
    (4, " \t\n", "xx", None),
    (5, "İstanbul ÄÖ 𠮷田 ß x \x00 !!", "xx", "books"),
    (6, random_text(1, 40), "xx", "books"),
    (-7, LONG_TEXT, "xx", "web"),
    (None, random_text("no id", 25), "xx", None),
    (None, None, None, None),
    (None, None, None, None),
]


def edge_case_documents(
    spark: SparkSession, rows: list[tuple] = EDGE_CASE_ROWS
) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names conflict with internal ones.

    The default rows cover nulls in every field, blank and very long texts, and duplicates.
    """
    docs = make_df(spark, DOCUMENTS_SCHEMA, "doc_id text lang source", *rows)
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Sort tuples in the same order as ``collect_sorted``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("Python", "Pandas", "Arrow"))


def write_corpus(folder: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.mode("append").parquet(f"{folder}/{name}.parquet")
    return str(folder)


def run_reference_sql(name: str, corpus_dir: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB. Corpus tables may be Parquet files or directories."""
    connection = duckdb.connect()
    for table_path in Path(corpus_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
    return connection.sql(definition(name)).to_arrow_table()
