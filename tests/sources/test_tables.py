from datetime import datetime

import pytest

from modelmill.session import new_scratch_path
from modelmill.sources import datasets, files, tables, versions
from tests.support import NAN, assert_same_rows, table, collect_tuples


def test_read_source_accepts_dataframe_query_path_or_table_name(spark, folder):
    df = spark.sql("SELECT 1 AS id, TIMESTAMP '2020-01-01 12:00:00Z' AS at")
    df.createOrReplaceTempView("one_row")
    df.write.parquet(f"{folder}/stored")
    for source in (
        df,
        "one_row",
        "SELECT * FROM one_row WHERE id = 2 / 2",
        f"{folder}/stored",
    ):
        assert collect_tuples(tables.read_source(spark, source)) == [
            (1, datetime(2020, 1, 1, 12))
        ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "a")
    second = new_scratch_path(spark, "a")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_write_groups_overwrites_only_input_groups(spark, folder):
    names = ["", "a/b", "a_b", "A/b", "007", "é" * 300]
    schema = "name string, run int"
    tables.write_groups(
        table(spark, schema, [(name, 1) for name in names]), folder, "name"
    )
    written = tables.write_groups(table(spark, schema, [("a/b", 2)]), folder, "name")
    assert_same_rows(
        collect_tuples(written), [(name, 1 + (name == "a/b")) for name in names]
    )
    for name in names:
        assert (
            spark.read.parquet(tables.group_folder(folder, name)).first().name == name
        )


def test_csv_round_trip_preserves_values(spark, folder):
    rows = [
        (" a ", 1.5),
        ('say "hi", \\ok', NAN),
        ("two\r\nlines\n", None),
        (None, None),
        ("#", -0.0),
    ]
    tables.write_csv(table(spark, "text string, x double", rows), f"{folder}/csv")
    assert_same_rows(
        collect_tuples(
            tables.read_csv(spark, f"{folder}/csv", "text string, x double")
        ),
        rows,
    )


def test_split_files_are_prefixed_with_split_name(spark, tmp_path):
    path = str(tmp_path / "csv")
    tables.write_split_csv(
        table(spark, "split string, x int", [("train", 1), ("test", 2)]), path
    )
    tables.write_split_csv(table(spark, "split string, x int", [("train", 3)]), path)
    (csv_file,) = tmp_path.rglob("*.csv")
    assert csv_file.name.startswith("train-") and csv_file.read_text() == "x\n3\n"


def test_only_committed_versions_are_visible(spark, folder):
    with pytest.raises(FileNotFoundError):
        versions.get_latest_version(spark, folder)
    created_versions = []
    for publish in (True, False, None):
        created_versions.append(versions.get_next_version(spark, folder))
        files.write_json(spark, f"{created_versions[-1].folder}/model.json", {})
        if publish is not None:
            created_versions[-1].commit(spark, publish)
    assert (
        created_versions[0].number
        < created_versions[1].number
        < created_versions[2].number
    )
    assert versions.get_latest_version(spark, folder) == created_versions[0]
    assert (
        versions.get_latest_version(spark, folder, published=False)
        == created_versions[1]
    )


def test_dataset_preserves_column_types_and_roles(spark, folder):
    df = table(
        spark,
        "y string, id string, half string",
        [("1", "7", "1"), ("x", "8", "x"), ("2", "", "")],
    )
    datasets.import_dataset(df, folder, "small", {"id": "category"}, {"y": "target"})
    loaded = datasets.load_dataset(spark, folder, "small")
    assert_same_rows(
        collect_tuples(loaded), [(1.0, "7", "1"), (None, "8", "x"), (2.0, None, None)]
    )
    assert collect_tuples(datasets.describe_dataset(loaded)) == [
        ("y", 0, "numeric", "numeric", "target", True, 3, 0, 1),
        ("id", 1, "numeric", "category", "feature", True, 3, 1, 0),
        ("half", 2, "text", "text", "feature", True, 3, 1, 0),
    ]


@pytest.mark.parametrize(
    ("name", "overrides", "complaint"),
    [
        ("../outside", {}, "a name holds"),
        ("ok", {"absent": "category"}, "no such columns"),
        ("ok", {"y": "colour"}, "unknown type"),
        ("ok", {"y": ["numeric", False]}, "may not be null"),
    ],
)
def test_import_dataset_rejects_invalid_input(
    spark, folder, name, overrides, complaint
):
    with pytest.raises(ValueError, match=complaint):
        datasets.import_dataset(
            table(spark, "y string", [("",)]), folder, name, overrides, {}
        )


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        tables.write_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_write_json_overwrites_without_leaving_temp_files(spark, tmp_path):
    for value in ({"long": "x" * 1000}, {"short": 1}):
        files.write_json(spark, f"{tmp_path}/state.json", value)
        assert files.read_json(spark, f"{tmp_path}/state.json") == value
    assert files.list_names(spark, str(tmp_path)) == ["state.json"]
