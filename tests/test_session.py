"""Scratch space comes from the session's checkpoint directory and never repeats."""

from tributary.session import checkpoint_root, scratch_path
from tributary.sources.external import keyspace_options


def test_checkpoint_root_uses_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert checkpoint_root(spark) == root


def test_scratch_paths_are_new_each_time(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark)) and "/x-" in a


def test_keyspace_options():
    assert keyspace_options("shop", "ratings") == {"keyspace": "shop", "table": "ratings"}
