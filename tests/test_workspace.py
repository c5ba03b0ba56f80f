"""Test workspace storage for intermediate tables and concurrent execution of actions."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyworks.session import run_concurrently
from tallyworks.sinks.files import ManagedDirectory
from tallyworks.sinks.workspace import IterationCheckpoint, new_workspace_path


def make_fake_session(master, conf):
    """Return a stub of a cluster SparkSession; the addresses in these tests are placeholders."""
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_workspace_paths_are_unique_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs://shared/work"})
    first = new_workspace_path(session, "totals")
    second = new_workspace_path(session, "totals")
    assert first.startswith("hdfs://shared/work/")
    assert first != second


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_workspace_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace_path(make_fake_session(master, {}), "totals")


def test_iteration_checkpoint_retains_only_latest_version(spark):
    checkpoint = IterationCheckpoint(spark, "doubling")
    first_df, _ = checkpoint.advance(
        spark.range(0, 4, numPartitions=1), rows=F.count("*")
    )
    (first_file,) = first_df.inputFiles()
    _, metrics = checkpoint.advance(
        first_df.union(first_df), rows=F.count("*"), total=F.sum("id")
    )
    assert metrics == {"rows": 8, "total": 12}
    assert not Path(first_file.removeprefix("file:")).exists()


def test_managed_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedDirectory(spark, str(tmp_path))


def test_run_concurrently_completes_all_actions_before_raising(spark):
    calls = []

    def invert(number):
        calls.append(number)
        return 1 / number

    assert run_concurrently(spark, invert, [4, 2, 1]) == [0.25, 0.5, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, invert, range(20))
    assert len(calls) == 23
