"""Register the scalar expression builders as Spark SQL functions."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from batchwright.functions import parsing, text

# SQL function name -> (return type, expression builder).
SQL_FUNCTIONS = {
    "clean_blank": ("string", text.clean),
    "employee_id": ("string", text.employee_id),
    "fold_text": ("string", text.fold),
    "yes_no_flag": ("smallint", text.yes_no_flag),
    "parse_date": ("date", parsing.parse_date),
    "parse_decimal": (parsing.AMOUNT_TYPE, parsing.parse_decimal),
    "parse_money": (parsing.AMOUNT_TYPE, parsing.parse_money),
}


def register_sql_functions(
    spark: SparkSession, names: Iterable[str] = tuple(SQL_FUNCTIONS)
) -> None:
    """Register session-scoped functions for use in select lists, filters and join conditions.

    Spark inlines SQL functions, so they add no overhead to the underlying expressions.
    """
    for name in names:
        return_type, build_expr = SQL_FUNCTIONS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(raw_text string) "
            f"RETURNS {return_type} RETURN {build_expr('raw_text')}"
        )
