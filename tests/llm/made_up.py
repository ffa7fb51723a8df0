"""Small synthetic corpora and helpers for the tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size digest content salt copies row key bucket shard task tile known vote host language "
    "length piece offset original identity score rank block _salt _step _stays origin weight"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 300) -> str:
    """Generate random text whose words follow a Zipf distribution."""
    weights = [1 / rank for rank in range(1, vocabulary + 1)]
    word_ids = random.Random(seed).choices(range(vocabulary), weights, k=num_words)
    return " ".join(f"w{word_id}" for word_id in word_ids)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    " two  words\n",
    "Ünï cödé with other spaces \x1c\x85 and 😀 and \x00",
    "again " * 40,
    generate_text(0, 60_000),
]


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with ids from 0 and extra columns to expose name collisions."""
    return with_conflicting_columns(
        table(spark, enumerate(texts), "doc_id bigint, text string")
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def tokenize_words(text: str | None) -> list[bytes]:
    """Tokenize as the models do, using bytes so case folding and whitespace are ASCII-only."""
    return (text or "").encode().lower().split()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
