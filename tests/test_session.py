"""Shared scratch space comes from the session's checkpoint folder."""

from __future__ import annotations

from quarry.session import checkpoint_root, scratch_dir


def test_scratch_folders_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and "/quarry/job-" in a
