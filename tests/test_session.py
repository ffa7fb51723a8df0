"""Tests for temporary Spark session config overrides."""

import pytest

from batchwright.session import wide_steps_unfused

MAX_FIELDS_CONF = "spark.sql.codegen.maxFields"


@pytest.mark.parametrize("chosen", [None, "70"])
def test_overlapping_contexts_preserve_user_limit_and_restore_config(spark, chosen):
    session = spark.newSession()
    if chosen:
        session.conf.set(MAX_FIELDS_CONF, chosen)
    first_context = wide_steps_unfused(session)
    first_context.__enter__()
    with pytest.raises(KeyError), wide_steps_unfused(session):
        first_context.__exit__(None, None, None)
        assert session.conf.get(MAX_FIELDS_CONF) == (chosen or "24")
        raise KeyError
    assert session.conf.get(MAX_FIELDS_CONF, None) == chosen
