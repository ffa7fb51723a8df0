"""Small DataFrames for metadata such as log events or batch descriptors."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame with schema ``ddl``, ignoring keys not in the schema.

    Rows are embedded as a literal in the plan because ``createDataFrame`` starts Python workers.
    """
    json_col = F.lit(json.dumps(list(rows), default=str))
    parsed_col = F.from_json(json_col, f"array<struct<{ddl}>>", {"mode": "FAILFAST"})
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed_col))
