"""Production settings shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from batchwright.llm.mixing import (
    mix_documents,
    plan_mix,
    round_robin_weights,
    word_count,
)
from batchwright.llm.packing import tokenize_and_split

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix with a budget of 1.5 times the corpus word count."""
    weighting = round_robin_weights(SOURCE_WEIGHTS)
    return plan_mix(
        docs, weighting, word_count("text"), budget=MIX_BUDGET, max_epochs=MAX_EPOCHS
    )


def build_standard_mixed_corpus(docs: DataFrame) -> DataFrame:
    """Resample the documents according to ``plan_standard_mix``."""
    weighting = round_robin_weights(SOURCE_WEIGHTS)
    size = word_count("text")
    return mix_documents(
        docs, weighting, size, budget=MIX_BUDGET, max_epochs=MAX_EPOCHS
    )


def build_standard_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize the documents and split them into pieces that fit a training sequence."""
    return tokenize_and_split(docs, capacity=SEQUENCE_TOKENS, end_id=END_OF_TEXT)
