from types import SimpleNamespace

import pytest

from modelmill.session import run_concurrently, new_scratch_path


def _session_without_shared_folder(master):
    ckpt_dirs = []
    sc = SimpleNamespace(
        master=master,
        setCheckpointDir=ckpt_dirs.append,
        getCheckpointDir=lambda: next(iter(ckpt_dirs), None),
    )
    return SimpleNamespace(conf={}, sparkContext=sc)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(_session_without_shared_folder(master), "job")


def test_local_scratch_paths_are_unique_and_share_parent_dir():
    session = _session_without_shared_folder("local[2]")
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert (
        first_path != second_path
        and first_path.rpartition("/")[0] == second_path.rpartition("/")[0]
    )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(size).count for size in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
