"""Resolve names to employee ids using a directory built from "Name (id)" strings.

Matching uses probabilistic record linkage. Each typo type has a likelihood, as does the name
belonging to someone outside the directory. A name is linked only if one employee has most of the
posterior probability. Candidates come from an equi-join on blocking keys, never from pairwise
comparison: a name has one key for its sorted words and one per single-character deletion. The
directory is first aggregated to one row per key, so common names cause no join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchwright.functions.text import fold
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import join_dimension, store_sized
from batchwright.plans.feed import BATCH_DATE, Feed
from batchwright.plans.tables import Table
from batchwright.sources.scratch import Scratch
from batchwright.sources.warehouse import Warehouse

DIRECTORY = Table("employee_directory", {"emp_id": "string", "name": "string"})

# Maps the deletions needed for a match (from the input name, from the directory name) to an
# evidence label and the probability of that typo at any one position.
_TYPO_TYPES = {
    (0, 0): ("REORDERED", "0.1"),
    (0, 1): ("DROPPED_CHARACTER", "0.02 / letters"),
    (1, 0): ("EXTRA_CHARACTER", "0.02 / letters / 26"),
    (1, 1): ("CHANGED_CHARACTER", "0.02 / letters / 26"),
}

# Prior probability that a person is not in the directory, and the entropy per character of a name.
_UNKNOWN_EMPLOYEE_PRIOR = 0.1
_BITS_PER_CHARACTER = 2.5

_NAME_AND_ID_PATTERN = r"r'(?s)^(.*)\((\d+)\)\z'"


def extract_employee_names(extract_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct pairs of ``emp_id`` and normalized ``name`` in each batch."""
    columns = ", ".join(field.source for field in feed.fields_of_kind("employee"))
    values_df = extract_df.selectExpr(
        BATCH_DATE, f"explode(array({columns})) AS text"
    ).distinct()
    employees_df = values_df.selectExpr(
        BATCH_DATE,
        f"regexp_extract(trim(text), {_NAME_AND_ID_PATTERN}, 2) AS emp_id",
        f"{fold(f'regexp_extract(trim(text), {_NAME_AND_ID_PATTERN}, 1)')} AS name",
    )
    return employees_df.filter("name != ''").distinct()


def write_directory(warehouse: Warehouse, employees_df: DataFrame) -> DataFrame:
    """Add pairs of ``emp_id`` and ``name`` to the stored directory and return the full table."""
    combined_df = warehouse.read(DIRECTORY).union(
        employees_df.select(*DIRECTORY.columns)
    )
    return warehouse.replace(DIRECTORY, combined_df.distinct())


def link_names(
    df: DataFrame,
    name_column: str,
    directory_df: DataFrame,
    *,
    min_confidence: float = 0.8,
    max_fuzzy_length: int = 256,
) -> DataFrame:
    """Add a nullable ``emp_id`` and the best match's ``evidence`` and ``confidence`` to each row.

    An exact match gets the directory's id, or null if the name has several. Other names are fuzzy
    matched, allowing reordered words and one deleted, inserted, substituted or moved character.
    Ambiguous, unknown and blank names stay null, as do typos in names short enough to match by
    chance. Typo matching is quadratic in name length, so it is limited to ``max_fuzzy_length``.
    """
    normalized_df = df.withColumn("_name", F.expr(fold(f"`{name_column}`")))
    with Scratch(df.sparkSession, "linkage") as scratch:
        employees_df = directory_df.selectExpr("emp_id", f"{fold('name')} AS name")
        employees_df = scratch.store(
            employees_df.filter("emp_id IS NOT NULL AND name != ''").distinct()
        )
        employee_counts_df = _count_employees_by(employees_df, ["name"])
        names_df = (
            normalized_df.selectExpr("_name AS name").filter("name != ''").distinct()
        )
        joined_df = scratch.store(names_df.join(employee_counts_df, "name", "left"))
        exact_matches_df = joined_df.filter("holders IS NOT NULL").selectExpr(
            "name", "emp_id", "'SAME' AS evidence", "1 / holders AS confidence"
        )
        unmatched_df = joined_df.filter("holders IS NULL").select("name")
        fuzzy_matches_df = _find_best_matches(
            unmatched_df, employees_df, max_fuzzy_length, scratch
        ).withColumn(
            "emp_id", F.expr(f"IF(confidence >= {min_confidence}, emp_id, NULL)")
        )
        links = store_sized(
            exact_matches_df.unionByName(fuzzy_matches_df).withColumnRenamed(
                "name", "_name"
            )
        )
    link_columns = [column for column in links.rows.columns if column != "_name"]
    return join_dimension(normalized_df.drop(*link_columns), links, ["_name"]).drop(
        "_name"
    )


def evaluate_links(links_df: DataFrame, true_id_column: str) -> DataFrame:
    """Compute the ``precision`` and ``recall`` of links against a ground-truth id column."""
    true_positives_expr = f"count_if(emp_id = {true_id_column})"
    return links_df.selectExpr(
        "count(*) AS names",
        "count(emp_id) AS linked",
        f"{true_positives_expr} AS linked_rightly",
        f"try_divide({true_positives_expr}, count(emp_id)) AS precision",
        f"try_divide({true_positives_expr}, count(*)) AS recall",
    )


def _find_best_matches(
    names_df: DataFrame,
    employees_df: DataFrame,
    max_fuzzy_length: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the most likely candidate for each name that has one.

    Employees who share a name count as a single candidate with a null id.
    """
    index_df = _count_employees_by(
        _with_blocking_keys(employees_df, max_fuzzy_length, "theirs"), ["key", "theirs"]
    )
    probe_df = _with_blocking_keys(names_df, max_fuzzy_length, "ours")
    matches_df = join_dimension(
        probe_df, store_sized(index_df, scratch), ["key"], "inner"
    )
    typo_cases = " ".join(
        f"WHEN ours = {input_deletions} AND theirs = {directory_deletions} "
        f"THEN struct(holders * double({probability}) AS likelihood, '{evidence}' AS evidence)"
        for (input_deletions, directory_deletions), (
            evidence,
            probability,
        ) in _TYPO_TYPES.items()
    )
    length_expr = "double(length(name)) AS letters"
    scored_df = matches_df.selectExpr(
        "*", length_expr, f"CASE {typo_cases} END AS slip"
    )
    candidates_df = aggregate(scored_df, ["name", "emp_id"], slip="max(slip)")
    best_matches_df = aggregate(
        candidates_df,
        ["name"],
        best="max(struct(slip, emp_id))",
        total="sum(slip.likelihood)",
    )
    unknown_weight = _UNKNOWN_EMPLOYEE_PRIOR * employees_df.count()
    chance_match_expr = (
        f"{unknown_weight}D * pow(2, -{_BITS_PER_CHARACTER}D * length(name))"
    )
    return best_matches_df.selectExpr(
        "name",
        "best.emp_id",
        "best.slip.evidence",
        f"best.slip.likelihood / (total + {chance_match_expr}) AS confidence",
    )


def _count_employees_by(employees_df: DataFrame, group_columns: list[str]) -> DataFrame:
    """Count distinct employees per group as ``holders``, with the ``emp_id`` if it is unique."""
    distinct_df = employees_df.select(*group_columns, "emp_id").distinct()
    return aggregate(
        distinct_df,
        group_columns,
        holders="count(*)",
        emp_id="IF(count(*) = 1, min(emp_id), NULL)",
    )


def _with_blocking_keys(
    names_df: DataFrame, max_fuzzy_length: int, deletions_column: str
) -> DataFrame:
    """Explode names into one row per blocking ``key``, with its deletion count (0 or 1)."""
    positions_expr = f"explode(sequence(0, IF(length(name) > {max_fuzzy_length}, 0, length(name)))) AS place"
    variant_expr = "IF(place = 0, name, overlay(name PLACING '' FROM place FOR 1))"
    key_expr = (
        f"xxhash64(sort_array(array_remove(split({variant_expr}, ' '), ''))) AS key"
    )
    return names_df.selectExpr("*", positions_expr).selectExpr(
        "*", key_expr, f"int(place > 0) AS {deletions_column}"
    )
