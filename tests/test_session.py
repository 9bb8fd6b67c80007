"""Tests for Spark session settings and shared folder resolution."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from starloom.errors import SettingsError
from starloom.session import default_settings, get_shared_folder


def make_fake_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_is_read_from_session_config():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_defaults_preserve_user_settings_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with default_settings(spark, {configured_key: "3", unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1k",
        )
    assert spark.conf.get(unset_key, None) is None


def test_default_stays_set_until_last_overlapping_context_exits(spark):
    config_key = "spark.sql.files.openCostInBytes"
    with ExitStack() as first_context:
        first_context.enter_context(default_settings(spark, {config_key: "1k"}))
        with default_settings(spark, {config_key: "1k"}):
            first_context.close()
            assert spark.conf.get(config_key) == "1k"
    assert spark.conf.get(config_key, None) is None
