"""Tests for the checkpoint directory that stores intermediate results."""

from unittest.mock import Mock

import pytest

from aerosol_qc.session import materialize, shared_folder


def mock_cluster_session(conf: dict) -> Mock:
    spark = Mock(conf=conf)
    spark.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    return spark


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_uses_configured_checkpoint_dir():
    spark = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
    shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpointed_rdd = (
        materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert checkpointed_rdd.getCheckpointFile().get().startswith(shared_folder(spark))
