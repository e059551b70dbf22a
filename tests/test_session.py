"""Tests that library defaults apply only to settings the Spark session leaves unset."""

from contextlib import ExitStack

import pytest

from riskloom.session import temporary_defaults


def test_defaults_respect_session_config_and_are_unset_after_failure(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionNum"
    with pytest.raises(ZeroDivisionError), temporary_defaults(
        spark, {configured_key: "3", unset_key: "5"}
    ):
        values_in_context = [spark.conf.get(key) for key in (configured_key, unset_key)]
        raise ZeroDivisionError
    assert values_in_context == ["8", "5"]
    assert [spark.conf.get(key, None) for key in (configured_key, unset_key)] == [
        "8",
        None,
    ]


def test_default_stays_set_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxPartitionNum"
    with ExitStack() as outer_stack:
        with temporary_defaults(spark, {key: "5"}):
            outer_stack.enter_context(temporary_defaults(spark, {key: "5"}))
        assert spark.conf.get(key, None) == "5"
    assert spark.conf.get(key, None) is None
