"""End-to-end training test across different core counts, each in its own Spark session."""

from concurrent.futures import ProcessPoolExecutor
from functools import partial
from multiprocessing import get_context

from modelmill.plans.taxi.training import taxi_tip_train
from modelmill.session import build_session
from tests.support import assert_same_rows, collect_tuples


def tip_scores(tables, folder, cores):
    spark_conf = {
        "spark.checkpoint.dir": f"{folder}/{cores}",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("modelmill-tests", f"local[{cores}]", spark_conf) as spark:
        assert spark.sparkContext.defaultParallelism == cores
        return collect_tuples(taxi_tip_train(spark, tables))


def test_scores_match_on_two_and_four_cores(tables, folder):
    with ProcessPoolExecutor(2, get_context("spawn"), max_tasks_per_child=1) as pool:
        two_core_scores, four_core_scores = pool.map(
            partial(tip_scores, tables, folder), [2, 4]
        )
    assert two_core_scores
    assert_same_rows(two_core_scores, four_core_scores)
