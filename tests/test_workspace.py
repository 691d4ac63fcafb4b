"""Test directory resolution for intermediate results and preservation of the caller's session config."""

from types import SimpleNamespace

import pytest

from trafficlens.plans.families import label_traffic_extended
from trafficlens.workspace import CHECKPOINT_SETTING, get_shared_dir


def make_fake_session(master, conf):
    """Return a fake session with no checkpoint directory and a list that records ``setCheckpointDir`` calls."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_uses_configured_checkpoint_dir():
    spark, checkpoint_dirs = make_fake_session(
        "yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert (get_shared_dir(spark), checkpoint_dirs) == (
        "hdfs:///shared",
        ["hdfs:///shared/"],
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_raises_on_cluster_without_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(make_fake_session(master, {})[0])


def test_job_preserves_session_config(spark, awkward_dir):
    original_conf = spark.conf.getAll
    label_traffic_extended(spark, awkward_dir)
    assert spark.conf.getAll == original_conf
