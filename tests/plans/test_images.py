import json
import math
import tarfile
from pathlib import Path

import numpy as np
import pytest

from modelmill.functions.pictures import PPM_HEADER
from modelmill.learning.backbones import (
    load_onnx,
    load_patch_filters,
    pretrain_patch_filters,
)
from modelmill.plans.images import classifiers, manifests, pixels, shards
from modelmill.plans.images.duckdb_sql import IMPORT_REPORT
from modelmill.plans.images.pixels import KEY, load_images
from modelmill.sources.versions import get_latest_version
from tests.support import (
    NO_BROADCASTS,
    assert_binomial_count,
    query_pandas,
    settings,
    table,
    collect_tuples,
)


def _load_valid_images(tables):
    images = query_pandas(tables, "FROM images WHERE octet_length(ppm) = 3085", KEY)
    images = images[[ppm.startswith(PPM_HEADER) for ppm in images.ppm]]
    return images.assign(
        picture=[
            np.frombuffer(ppm[13:], np.uint8).reshape(32, 32, 3) for ppm in images.ppm
        ]
    )


def _accuracy(tables, scored, score_column):
    images = _load_valid_images(tables)
    test = images[(images.source_set == "test") & images.cls.between(0, 9)]
    assert dict(zip(scored[KEY], scored.cls)) == test.cls.to_dict()
    assert (np.stack(scored[score_column]).argmax(axis=1) == scored.predicted).all()
    return (scored.predicted == scored.cls).mean()


def test_tensors_are_channel_first_and_normalized(spark, rough_tables):
    actual = pixels.image_normalize(spark, rough_tables).toPandas()
    images = _load_valid_images(rough_tables)
    assert sorted(actual[KEY]) == sorted(images.index)
    expected = (
        np.stack(images.picture[actual[KEY]]).transpose(0, 3, 1, 2) / 255 - 0.5
    ) / 0.5
    np.testing.assert_allclose(
        np.stack(actual.pixel_values), expected.reshape(len(actual), -1), atol=1e-7
    )


def test_crops_are_within_image_bounds_and_resampled_exactly(spark, rough_tables):
    actual = pixels.image_augment(spark, rough_tables).toPandas()
    images = _load_valid_images(rough_tables)
    assert (
        dict(zip(actual[KEY], actual.augmented))
        == (images.source_set == "train").to_dict()
    )
    for row in actual.itertuples():
        assert (
            row.crop_top + row.crop_height <= 32
            and row.crop_left + row.crop_width <= 32
        )
        row_indices = [
            row.crop_top + math.floor((y + 0.5) * row.crop_height / 32)
            for y in range(32)
        ]
        column_indices = [
            row.crop_left + math.floor((x + 0.5) * row.crop_width / 32)
            for x in range(32)
        ]
        expected = images.picture[row.image_uri][
            np.ix_(row_indices, column_indices[:: -1 if row.flipped else 1])
        ]
        assert row.pixels == expected.tobytes()
        assert row.augmented or row.pixels == images.picture[row.image_uri].tobytes()

    augmented = actual[actual.augmented]
    area_fractions = augmented.crop_height * augmented.crop_width / 1024
    assert 0.07 < area_fractions.min() < 0.25 and area_fractions.max() > 0.75
    assert_binomial_count(augmented.flipped.sum(), len(augmented), 0.5)
    next_epoch = pixels.augment_training_images(
        load_images(spark, rough_tables), epoch=1
    ).toPandas()
    assert (next_epoch.pixels != actual.pixels)[actual.augmented].mean() > 0.95


def test_shard_contents_match_index(spark, rough_tables, folder):
    version = shards.prepare_shards(
        spark, load_images(spark, rough_tables), folder, shard_size=100
    )
    index = shards.read_index(spark, version).toPandas()
    images = query_pandas(
        rough_tables, "FROM images WHERE cls IS NOT NULL AND ppm IS NOT NULL", KEY
    )
    assert sorted(index[KEY]) == sorted(images.index)
    train = index[index.source_set == "train"]
    is_val_by_class = (train.split == "val").groupby(train.cls)
    assert is_val_by_class.sum().sum() == math.ceil(len(train) / 5)
    assert ((is_val_by_class.sum() - is_val_by_class.size() / 5).abs() < 1).all()

    for split, split_rows in index.sort_values("sample_key").groupby("split"):
        assert split_rows.sample_key.tolist() == [
            f"{i:06d}" for i in range(len(split_rows))
        ]
        assert split_rows.shard_path.tolist() == [
            f"{split}/{split}-{i // 100}.tar" for i in range(len(split_rows))
        ]
    for path, shard_rows in index.sort_values("sample_key").groupby("shard_path"):
        expected = []
        for row in shard_rows.itertuples():
            expected.append((f"{row.sample_key}.ppm", images.ppm[row.image_uri]))
            expected.append((f"{row.sample_key}.cls", str(row.cls).encode()))
        with tarfile.open(f"{version.folder}/{path}") as archive:
            assert [
                (member.name, archive.extractfile(member).read()) for member in archive
            ] == expected


def test_shards_are_identical_with_broadcast_joins_disabled(
    spark, rough_tables, folder
):
    def build_and_read_shards():
        root = Path(
            shards.prepare_shards(
                spark, load_images(spark, rough_tables), folder, shard_size=10
            ).folder
        )
        return {
            path.relative_to(root): path.read_bytes() for path in root.rglob("*.tar")
        }

    with settings(spark, NO_BROADCASTS):
        shards_without_broadcast = build_and_read_shards()
    assert (
        len(shards_without_broadcast) > 30
        and shards_without_broadcast == build_and_read_shards()
    )


def test_latest_version_excludes_stale_shards_and_interrupted_runs(
    spark, small_tables, folder, monkeypatch
):
    images = load_images(spark, small_tables)
    shards.archive_images(spark, images, folder, shard_size=10)
    committed_version = shards.archive_images(spark, images, folder)

    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(shards, "pack_shards", raise_interrupted)
    with pytest.raises(InterruptedError):
        shards.archive_images(spark, images, folder)
    assert get_latest_version(spark, folder) == committed_version
    assert [path.name for path in Path(committed_version.folder).rglob("*.tar")] == [
        "all-0.tar"
    ]


def test_audit_flags_samples_with_unsupported_image_formats(spark, tmp_path):
    # Synthetic file contents.
    members = {
        "a.JPG": b"not a ppm",
        "a.cls": b"3",
        "b.png": b"",
        "b.cls": b"three",
        "c.gif": b"",
    }
    with tarfile.open(tmp_path / "foreign.tar", "w") as archive:
        for name, content in members.items():
            (tmp_path / name).write_bytes(content)
            archive.add(tmp_path / name, name)
    audit = shards.audit_shards(spark, str(tmp_path)).select(
        "sample_key", "status", "byte_length"
    )
    assert collect_tuples(audit) == [
        ("a", "bad_image", 9),
        ("b", "no_class", 0),
        ("c", "no_image", None),
    ]


@pytest.mark.parametrize(
    "query",
    [
        classifiers.softmax_classifier,
        classifiers.mlp_classifier,
        classifiers.pretrained_image_features,
    ],
)
def test_classifiers_exceed_minimum_test_accuracy(spark, tables, query):
    scored = query(spark, tables).toPandas()
    np.testing.assert_allclose(np.stack(scored.probabilities).sum(axis=1), 1)
    assert _accuracy(tables, scored, "probabilities") > 0.6


@pytest.mark.parametrize("copies", [0, 1, 50])
def test_filter_pretraining_handles_empty_input_and_blank_images(spark, copies):
    images = table(
        spark, "id int, pixels binary", [(i, bytes(3072)) for i in range(copies)]
    )
    extract_features = load_patch_filters(pretrain_patch_filters(images, "pixels"))
    assert np.isfinite(extract_features(np.zeros((2, 3072), np.uint8))).all()


def test_training_from_shards_keeps_epoch_with_lowest_validation_loss(
    spark, tables, tmp_path
):
    folder = str(tmp_path)
    shards.prepare_shards(spark, load_images(spark, tables), f"{folder}/shards")
    scored = classifiers.train_from_shards(
        spark, f"{folder}/shards", f"{folder}/best", folder
    ).toPandas()
    losses = [
        epoch["val_loss"]
        for epoch in json.loads((tmp_path / "history.json").read_text())
    ]
    assert set(scored.best_epoch) == {np.argmin(losses)}
    assert len(losses) == min(20, np.argmin(losses) + 6)

    accuracy = _accuracy(tables, scored, "class_logits")
    assert (
        json.loads((tmp_path / "metrics.json").read_text())["accuracy"]
        == accuracy
        > 0.45
    )
    confusion = spark.read.csv(
        f"{folder}/confusion_matrix", header=True, inferSchema=True
    ).toPandas()
    assert confusion[
        confusion.target == confusion.predicted
    ].example_count.sum() == round(accuracy * len(scored))


def test_manifest_files_are_imported_as_a_named_dataset(spark, tmp_path):
    (tmp_path / "a.csv").write_text('one, b ,"a, z"\ngone,b\n"broken,b\n')
    (tmp_path / "b.csv").write_text("one,b,\ntwo\n,b\n")
    image_rows = [(name, "train", b"bytes") for name in ("one", "two", "unlisted")]
    images = table(spark, "image_uri string, source_set string, ppm binary", image_rows)
    manifest_paths = f"{tmp_path}/a.csv,{tmp_path}/b.csv"
    assert sorted(
        collect_tuples(
            manifests.import_images(spark, "set", manifest_paths, images, str(tmp_path))
        )
    ) == [
        ("gone", ["b"], None, "missing_file"),
        ("one", ["a, z", "b"], 5, "multi_label"),
        ("two", [], 5, "unlabeled"),
    ]
    assert spark.read.parquet(f"{tmp_path}/set").count() == 2


def test_multilabel_classifier_exceeds_minimum_f1(spark, tables):
    scored = manifests.labeled_image_train(spark, tables).toPandas()
    labels_by_image = query_pandas(tables, IMPORT_REPORT, KEY).label_names
    assert all(
        (row.label_name in labels_by_image[row.image_uri]) == row.has_label
        for row in scored.itertuples()
    )
    assert len(scored) == scored[KEY].nunique() * scored.label_name.nunique()
    predicted_positive = scored.probability >= 0.5
    assert (
        2
        * (predicted_positive & scored.has_label).sum()
        / (predicted_positive.sum() + scored.has_label.sum())
        > 0.7
    )


def _build_onnx_pooling_model(op_type=b"GlobalAveragePool"):
    """Return a hand-encoded ONNX protobuf model with a single node that pools each channel."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_float_tensor(name):
        return encode_field(1, name) + encode_field(2, encode_field(1, b"\x08\x01"))

    node = encode_field(1, b"x") + encode_field(2, b"y") + encode_field(4, op_type)
    graph = (
        encode_field(1, node)
        + encode_field(2, b"pool")
        + encode_field(11, encode_float_tensor(b"x"))
        + encode_field(12, encode_float_tensor(b"y"))
    )
    return b"\x08\x08" + encode_field(7, graph) + encode_field(8, b"\x10\x0d")


def test_onnx_model_receives_normalized_channel_first_images(
    spark, small_tables, tmp_path
):
    pytest.importorskip("onnxruntime")
    (tmp_path / "pool.onnx").write_bytes(_build_onnx_pooling_model())
    images = load_images(spark, small_tables)
    scored = pixels.score_images(
        spark, images, load_onnx, f"{tmp_path}/pool.onnx", str(tmp_path)
    ).toPandas()
    channel_means = np.stack(
        _load_valid_images(small_tables).picture[scored[KEY]]
    ).mean(axis=(1, 2))
    np.testing.assert_allclose(
        np.stack(scored.class_logits), channel_means / 127.5 - 1, atol=1e-4
    )


def test_linear_head_trains_on_large_magnitude_onnx_features(spark, tmp_path):
    pytest.importorskip("onnxruntime")
    (tmp_path / "norms.onnx").write_bytes(_build_onnx_pooling_model(b"GlobalLpPool"))

    def make_image_row(index):
        """Return a row with a bright, solid-color image whose brightest channel matches its class."""
        color = [200 + index % 7 + 30 * (channel == index % 3) for channel in range(3)]
        return (
            str(index),
            "test" if index % 10 == 0 else "train",
            index % 3,
            PPM_HEADER + bytes(color) * 1024,
        )

    images = table(
        spark,
        "image_uri string, source_set string, cls int, ppm binary",
        list(map(make_image_row, range(200))),
    )
    scored = classifiers.train_linear_head(
        spark, images, f"{tmp_path}/norms.onnx", str(tmp_path)
    ).toPandas()
    assert (
        np.stack(spark.read.parquet(f"{tmp_path}/features").toPandas().features).min()
        > 10
    )
    assert len(scored) == 20 and (scored.predicted == scored.cls).all()
