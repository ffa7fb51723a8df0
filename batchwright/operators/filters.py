"""Filters on columns that are expensive to compute."""

from pyspark.sql import DataFrame


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter like ``where``, but evaluate the columns in ``condition`` only once.

    Spark would push a regular filter below the projection and duplicate its expressions there.
    A generator that emits zero or one row is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(1), NULL)) AS _kept"
    ).drop("_kept")
