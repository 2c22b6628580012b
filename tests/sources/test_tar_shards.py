import tarfile

from pyspark.sql.functions import col, xxhash64

from modelmill.operators.ordering import with_positions_by_hash
from modelmill.sources import tar_shards
from modelmill.sources.tables import materialize
from modelmill.sources.tar_shards import pack_by_index, pack_shards, read_shards
from tests.support import get_physical_plan, table, collect_tuples

SAMPLES = [
    ("a/0.tar", "000001", b"\x00" * 700, "3"),
    ("a/0.tar", "000000", b"", None),
    ("b/0.tar", "000000", b"picture", "9"),
]


def _pack_samples(spark, output_dir):
    samples = table(
        spark, "shard_path string, sample_key string, ppm binary, cls string", SAMPLES
    )
    return pack_shards(samples, str(output_dir), {"ppm": col("ppm"), "cls": col("cls")})


def test_shards_round_trip_as_standard_tar_files(spark, tmp_path):
    assert _pack_samples(spark, tmp_path) == 2
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "0.tar",
        "0.tar",
    ]
    with tarfile.open(tmp_path / "a" / "0.tar") as archive:
        assert archive.getnames() == ["000000.ppm", "000001.ppm", "000001.cls"]
    samples = read_shards(spark, str(tmp_path)).orderBy("shard_path", "sample_key")
    assert [
        dict(members) for (members,) in collect_tuples(samples.select("members"))
    ] == [
        {"ppm": b""},
        {"ppm": b"\x00" * 700, "cls": b"3"},
        {"ppm": b"picture", "cls": b"9"},
    ]


def test_only_shards_that_span_two_ranges_are_shuffled_twice(
    spark, folder, monkeypatch
):
    df = spark.range(1100)
    hash_expr = xxhash64("id")
    plans = []
    index_exprs = [
        "concat(position div 10, '.tar') AS shard_path",
        "string(position) AS sample_key",
    ]
    index = materialize(
        with_positions_by_hash(df.where("id < 1000"), "id", hash_expr).selectExpr(
            "id", *index_exprs
        ),
        "index",
    )

    def spy_pack_shards(samples, *args):
        plans.append(get_physical_plan(samples))
        return pack_shards(samples, *args)

    monkeypatch.setattr(tar_shards, "pack_shards", spy_pack_shards)
    assert (
        0
        < pack_by_index(
            df, index, "id", hash_expr, folder, {"txt": col("id").cast("string")}
        )
        < 8
    )
    # One shuffle for the index alone, and one for the index joined with the payloads.
    assert plans[0].count("Exchange") == 2
    packed = read_shards(spark, folder).selectExpr(
        "bigint(string(members.txt))", "sample_key"
    )
    assert sorted(collect_tuples(packed)) == sorted(
        collect_tuples(index.select("id", "sample_key"))
    )


def test_corrupt_shards_are_reported_without_failing_scan(spark, tmp_path):
    # The corruption is synthetic.
    _pack_samples(spark, tmp_path)
    valid_bytes = (tmp_path / "a" / "0.tar").read_bytes()
    corrupt_shards = {
        "cut-in-data.tar": valid_bytes[:1200],
        "cut-in-header.tar": valid_bytes[:600],
        "junk.tar": b"junk",
    }
    for name, content in corrupt_shards.items():
        (tmp_path / name).write_bytes(content)
    samples = read_shards(spark, str(tmp_path)).toPandas()
    samples["name"] = samples.shard_path.str.rpartition("/")[2]
    assert sorted(samples[samples.error.notna()].name) == sorted(corrupt_shards)
    valid_counts = samples[samples.error.isna()].name.value_counts().to_dict()
    assert valid_counts == {"0.tar": 3, "cut-in-data.tar": 1, "cut-in-header.tar": 1}


def test_oversized_shard_is_reported_without_being_opened(spark, tmp_path):
    _pack_samples(spark, tmp_path)
    (tmp_path / "large.tar").write_bytes(bytes(30_000))
    samples = read_shards(spark, str(tmp_path), max_bytes=20_000)
    assert dict(collect_tuples(samples.groupBy("error").count())) == {
        None: 3,
        "the shard has more than 20000 bytes": 1,
    }
