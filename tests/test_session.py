"""Temporary storage and concurrent step execution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from reviewmill import session


def test_intermediate_tables_are_written_to_shared_dir(spark):
    df = session.checkpoint_to_table(spark.range(5))
    assert df.count() == 5
    shared_dir = session.get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in df.inputFiles())


def test_scratch_exit_deletes_only_scratch_tables(spark):
    with session.Scratch(spark) as scratch:
        scratch_df = scratch.table(spark.range(5))
        files = [Path(path.removeprefix("file:")) for path in scratch_df.inputFiles()]
        assert files and all(path.exists() for path in files)
        checkpointed_df = session.checkpoint_to_table(scratch_df)
    assert checkpointed_df.count() == 5 and not any(path.exists() for path in files)


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured = SimpleNamespace(
        sparkContext=context, conf={session.CHECKPOINT_DIR_CONF: "hdfs:///scratch"}
    )
    assert session.get_shared_dir(configured) == "hdfs:///scratch"
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR_CONF):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
