"""Tests for the lifecycle of materialized intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from batchwright.sources.scratch import Scratch, materialize, tidy_step


def input_files_exist(df):
    return all(Path(urlparse(file).path).exists() for file in df.inputFiles())


def test_step_cleans_up_only_its_own_intermediate_results(spark):
    df = spark.range(3)
    existing_df = materialize(df)
    with tidy_step(spark):
        with tidy_step(spark):
            inner_df = materialize(df)
        outer_df = materialize(df)
        result_df = materialize(outer_df, Scratch(spark, "kept"))
        assert input_files_exist(outer_df) and not input_files_exist(inner_df)
    assert not input_files_exist(outer_df)
    assert existing_df.count() == result_df.count() == materialize(df).count() == 3


def test_step_cleans_up_on_failure(spark):
    with pytest.raises(RuntimeError), tidy_step(spark):
        df = materialize(spark.range(3))
        raise RuntimeError("made-up crash")
    assert not input_files_exist(df)
