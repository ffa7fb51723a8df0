"""Classify sub-sources into source types by name.

The model is a decision list (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", 1994).
Each fragment (word or character n-gram) of the labeled names becomes a rule that predicts its most
frequent type, and a new name is classified by the most reliable matching rule. The rules are stored
as a regular table, so the numbers of fragments and types can scale beyond a single machine.
"""

from pyspark.sql import DataFrame

from batchwright.functions.text import fold, is_filled
from batchwright.operators.grouping import aggregate
from batchwright.operators.joins import Sized, join_dimension, store_sized
from batchwright.plans.feed import BATCH_DATE

# Extract whole words and character 5-grams; the latter tolerate a typo elsewhere in a word.
# Every name also gets the empty fragment, whose rule falls back to the most frequent type overall.
_FRAGMENTS_EXPR = r"""array_distinct(concat(
    array(''),
    regexp_extract_all(name_key, r'\p{L}+', 0),
    regexp_extract_all(concat('^', name_key, '$'), r'(?s)(?=(.{5}))', 1)))"""

# Smoothing: a pseudocount of misclassifications added to each rule to down-weight rare fragments.
_PRIOR_MISSES = 3


def extract_type_labels(extract: DataFrame) -> DataFrame:
    """Return each normalized sub-source name with its first batch and most frequent type."""
    normalized_df = extract.filter(is_filled("source_referring_value")).selectExpr(
        BATCH_DATE,
        f"{fold('source_referring_value')} AS name_key",
        f"{fold('source_reference_type')} AS stated",
    )
    type_counts = aggregate(
        normalized_df,
        ["name_key", "stated"],
        votes="count(*)",
        seen=f"min({BATCH_DATE})",
    )
    mode_expr = "min_by(stated, struct(-votes, stated)) FILTER (WHERE stated != '')"
    return aggregate(
        type_counts, ["name_key"], stated_type=mode_expr, first_batch="min(seen)"
    )


def learn_rules(train_df: DataFrame) -> Sized:
    """Learn a type and ``reliability`` per fragment from the output of ``extract_type_labels``."""
    fragments_df = _with_fragments(train_df.filter("stated_type IS NOT NULL"))
    rules = aggregate(
        aggregate(fragments_df, ["fragment", "stated_type"], names="count(*)"),
        ["fragment"],
        suggested="min_by(stated_type, struct(-names, stated_type))",
        reliability=f"max(names) / (sum(names) + {_PRIOR_MISSES})",
    )
    return store_sized(rules)


def suggest_types(names_df: DataFrame, rules: Sized) -> DataFrame:
    """Add ``predicted_type`` and ``confidence`` to distinct names; both are null without rules."""
    prediction_expr = "min_by(suggested, struct(-reliability, suggested)) FILTER (WHERE reliability > 0)"
    return aggregate(
        join_dimension(_with_fragments(names_df), rules, ["fragment"]),
        names_df.columns,
        predicted_type=prediction_expr,
        confidence="max(reliability)",
    )


def _with_fragments(names_df: DataFrame) -> DataFrame:
    return names_df.selectExpr("*", f"explode({_FRAGMENTS_EXPR}) AS fragment")
