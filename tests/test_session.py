"""Tests for the shared working directory and the query plan tuning helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from barloom import session
from barloom.storage import locate


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_work_dir_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    assert session.new_work_dir(spark, "job").startswith("hdfs:///shared/job-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(session.get_shared_dir(make_mock_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_mock_session("yarn", None))


@pytest.mark.parametrize("path", ["/a b/c", "/a b/c/", "file:/a b/c", "file:///a b/c"])
def test_locate_normalizes_local_paths(spark, path):
    assert locate(path)[1] == "/a b/c"


def test_lookup_join_splits_skewed_partition(spark, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    skewed_df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 0) AS key", "xxhash64(id) AS load"
    )
    counts_df = skewed_df.groupBy("key").count()
    with session.temporary_settings(spark, settings):
        joined_df = (
            session.join_lookup(skewed_df, counts_df, "key")
            .groupBy("key")
            .max("load", "count")
        )
        assert sum(row[-1] for row in joined_df.collect()) == 50_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
