from pyspark.sql.functions import col

from modelmill.sources import landing
from tests.support import settings, table, collect_tuples


def test_flags_one_first_line_per_file_across_partitions(spark, tmp_path):
    for name in ("a b%.csv", "c.csv"):
        (tmp_path / name).write_bytes(b"head\r\n" + b"head\n\n" * 500)
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with settings(spark, small_partition_conf):
        lines = landing.read_lines(spark, str(tmp_path)).toPandas()
    assert len(lines) == lines.line_id.nunique() == 2002
    assert lines.line_text.value_counts().to_dict() == {"head": 1002, "": 1000}
    first_line_paths = lines[lines.first_line].file_path
    assert sorted(path.rpartition("/")[2] for path in first_line_paths) == [
        "a b%.csv",
        "c.csv",
    ]


def test_selects_files_by_path_list_glob_and_name(spark, tmp_path):
    for name in ("train-1", "test-1", "old-train-1", "Train-2"):
        (tmp_path / name).write_text(name)
    by_path = landing.read_lines(
        spark, f"{tmp_path}/Train-2,{tmp_path}/{{test,train}}-1"
    )
    assert sorted(collect_tuples(by_path.select("line_text"))) == [
        ("Train-2",),
        ("test-1",),
        ("train-1",),
    ]
    by_name = landing.read_split_lines(spark, str(tmp_path)).select(
        "split", "line_text"
    )
    assert sorted(collect_tuples(by_name)) == [("test", "test-1"), ("train", "train-1")]


def test_restored_files_round_trip_with_archived_paths(spark, folder):
    paths = ["taxi/a.csv", "../up.csv", "/x//_y/.hidden", "s p+a%20ce/é:*[1].csv"]
    raw_lines = ["", "carriage\rreturn\r", " padded "]
    rows = [
        (0, "taxi", path, line_no, text)
        for path in paths
        for line_no, text in enumerate(raw_lines, 1)
    ]
    table(spark, landing.ARCHIVE_SCHEMA, rows).write.parquet(
        f"{folder}/file_lines.parquet"
    )
    lines = landing.restore_and_read_lines(spark, folder, "taxi").drop("line_id")
    assert sorted(collect_tuples(lines)) == sorted(
        (path, line_no == 1, text) for _, _, path, line_no, text in rows
    )


def test_large_file_is_restored_in_parts_with_headers(spark, folder):
    rows = [
        (line_no, "f", "big.csv", line_no, f"line {line_no}")
        for line_no in range(1, 11)
    ]
    archive = table(spark, landing.ARCHIVE_SCHEMA, rows)
    assert (
        landing.restore_files(archive, folder, header="declared", lines_per_part=4) == 3
    )
    records = landing.read_lines(spark, folder).where(~col("first_line"))
    assert sorted(collect_tuples(records.select("line_text"))) == sorted(
        (row[4],) for row in rows[1:]
    )


def test_lines_are_numbered_per_file_across_blocks(spark, tmp_path):
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 600))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines = landing.read_numbered_lines(spark, str(tmp_path)).toPandas()
    assert (
        len(lines) == 2 * 599 and (lines.line_no == lines.line_text.astype(int)).all()
    )
