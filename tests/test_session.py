"""Tests for temporary Spark configuration overrides."""

from contextlib import ExitStack

import pytest

from metrotrek.session import temporary_settings

CONF_KEY = "spark.sql.files.maxRecordsPerFile"


def test_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(temporary_settings(spark, {CONF_KEY: "5"}))
        second.enter_context(temporary_settings(spark, {CONF_KEY: "5"}))
        first.close()
        assert spark.conf.get(CONF_KEY, None) == "5"
    assert spark.conf.get(CONF_KEY, None) is None


def test_nested_contexts_restore_previous_values_after_exception(spark):
    session = spark.newSession()
    session.conf.set(CONF_KEY, "7")
    with temporary_settings(session, {CONF_KEY: "5"}):
        with pytest.raises(KeyError), temporary_settings(session, {CONF_KEY: "7"}):
            raise KeyError
        assert session.conf.get(CONF_KEY) == "5"
    assert session.conf.get(CONF_KEY) == "7"
