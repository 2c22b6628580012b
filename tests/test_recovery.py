"""Test that results are unchanged when completed shuffle output is lost, as happens on executor failure."""

import threading
from contextlib import contextmanager

import pytest

from modelmill.plans.bikes.datasets import epoch_batches
from modelmill.plans.images.shards import tar_shard_scan
from modelmill.plans.taxi.evaluation import calibration_histogram
from tests.support import NO_BROADCASTS, assert_same_rows, settings, collect_tuples


@contextmanager
def _simulate_shuffle_loss(spark):
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        # Spark aborts a stage after four consecutive failed attempts.
        for _ in range(3):
            if not stop_event.wait(0.4):
                tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "query", [calibration_histogram, epoch_batches, tar_shard_scan]
)
def test_recomputed_stages_produce_same_rows(spark, tables, query):
    with settings(spark, NO_BROADCASTS):
        expected = collect_tuples(query(spark, tables))
        with _simulate_shuffle_loss(spark):
            assert_same_rows(collect_tuples(query(spark, tables)), expected)
