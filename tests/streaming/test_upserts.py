from modelmill.streaming.upserts import UpsertTable
from tests.support import table, collect_tuples

SCHEMA = "key string, value int"


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, folder):
    target = UpsertTable(folder, SCHEMA, ["key"], snapshot_every=2)
    expected = {}
    assert target.read(spark).isEmpty()
    for batch_id, keys in enumerate(
        [["a", None], ["b"], [None, "c"], ["a"], [], ["b"]]
    ):
        expected_before = dict(expected)
        expected |= dict.fromkeys(keys, batch_id)
        target.upsert(table(spark, SCHEMA, [(key, batch_id) for key in keys]), batch_id)
        rows = collect_tuples(target.read(spark))
        assert len(rows) == len(expected) and dict(rows) == expected
        assert (
            dict(collect_tuples(target.read(spark, before=batch_id))) == expected_before
        )
    assert {path.split("/")[-2] for path in target.read(spark).inputFiles()} == {
        "batch=4",
        "batch=5",
    }


def test_uncommitted_batch_is_ignored_and_replay_is_idempotent(spark, folder):
    target = UpsertTable(folder, SCHEMA, ["key"])
    target.upsert(table(spark, SCHEMA, [("a", 0)]), 0)
    table(spark, SCHEMA, [("half written", 1)]).write.parquet(f"{folder}/batch=1")
    assert collect_tuples(target.read(spark)) == [("a", 0)]
    for value in (1, 99):
        target.upsert(table(spark, SCHEMA, [("a", value)]), 1)
        assert collect_tuples(target.read(spark)) == [("a", 1)]
