"""The shared work folder comes from the session's checkpoint setting."""

import os

from tallyframe.session import checkpoint_root, fresh_dir


def test_checkpoint_root_is_stable_and_registered(spark):
    root = checkpoint_root(spark)
    assert root == checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir()


def test_fresh_dirs_are_new_and_under_the_root(spark):
    root = checkpoint_root(spark)
    a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert not os.path.exists(a.replace("file:", ""))
