"""Where intermediate tables may go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from starloom.sources.storage import is_single_machine, shared_root, side_by_side


def test_single_machine():
    assert is_single_machine("local") and is_single_machine("local[8]")
    assert not any(map(is_single_machine, ("local-cluster[2,1,1024]", "yarn", "spark://host:7077")))


def test_a_cluster_needs_a_shared_folder():
    conf = SimpleNamespace(get=lambda *a: None)
    context = SimpleNamespace(getCheckpointDir=lambda: None, getConf=lambda: conf, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf=conf))


def test_jobs_side_by_side(spark):
    assert side_by_side(spark, *[spark.range(n).count for n in (3, 0, 5)]) == [3, 0, 5]
    assert side_by_side(spark) == []
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda: spark.range(2).count(), lambda: 1 // 0)
