"""Pack images into tar shards for training, and audit existing shards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    try_element_at,
    when,
)

from modelmill.functions import pictures
from modelmill.functions.hashing import seeded_hash
from modelmill.functions.numbers import parse_integer
from modelmill.operators.joins import fits_broadcast
from modelmill.operators.ordering import with_positions_by_hash
from modelmill.operators.splits import stratified_split
from modelmill.plans.images.pixels import KEY, load_images
from modelmill.session import new_scratch_path
from modelmill.sources.tables import Source, materialize, read_source, write_table
from modelmill.sources.tar_shards import pack_by_index, pack_shards, read_shards
from modelmill.sources.versions import Version, get_next_version

SHARD_SIZE = 1000
IMAGE_EXTENSIONS = ("ppm", "jpg", "jpeg", "png")


def write_shards(
    assignments: DataFrame,
    images: DataFrame,
    members: Mapping[str, Column],
    output: str,
    shard_size: int = SHARD_SIZE,
) -> Version:
    """Pack the images that have a `split` in `assignments` into a new version under `output`.

    A version contains `<split>/<split>-<n>.tar` files and an `index` table. It is committed after its
    last shard is written, so the latest version never contains partial or stale shards.
    Sample positions are computed from the keys alone, and image bytes are shuffled only for packing.
    The shards are identical whether or not the index is small enough to broadcast.
    """
    spark = images.sparkSession
    version = get_next_version(spark, output)
    # All splits use the train split's hash order, so an image's hash range depends only on its key.
    sort_hash = seeded_hash(lit("train"), KEY, seed="shards")
    shard_id = floor(col("position") / shard_size)
    numbered_df = with_positions_by_hash(assignments, KEY, sort_hash, ["split"]).select(
        *assignments.columns,
        format_string("%06d", "position").alias("sample_key"),
        format_string("%s/%s-%d.tar", "split", "split", shard_id).alias("shard_path"),
    )
    index_df = write_table(numbered_df, f"{version.folder}/index").select(
        KEY, "sample_key", "shard_path"
    )
    if fits_broadcast(index_df):
        pack_shards(images.join(broadcast(index_df), KEY), version.folder, members)
    else:
        pack_by_index(images, index_df, KEY, sort_hash, version.folder, members)
    version.commit(spark)
    return version


def read_index(spark: SparkSession, shards: Version) -> DataFrame:
    """Read the index that maps each image to its shard and sample key."""
    return spark.read.parquet(f"{shards.folder}/index")


def prepare_shards(
    spark: SparkSession,
    images: Source,
    output: str,
    shard_size: int = SHARD_SIZE,
    seed: int = 25,
) -> Version:
    """Pack labelled images into train, val and test shards; val is a stratified 20% of the training set."""
    labelled_df = read_source(spark, images).dropna(subset=["cls", "ppm"])
    byte_length = length("ppm").alias("byte_length")
    metadata_df = materialize(
        labelled_df.select(KEY, "source_set", "cls", byte_length), "image-list"
    )
    train_df, test_df = (
        metadata_df.filter(col("source_set") == name) for name in ("train", "test")
    )
    assignments = (
        stratified_split(train_df, KEY, "cls", seed=seed)
        .drop("class_count")
        .union(test_df.withColumn("split", lit("test")))
    )
    members = {"ppm": col("ppm"), "cls": col("cls").cast("string")}
    return write_shards(assignments, labelled_df, members, output, shard_size)


def read_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Read all samples from the shards under `folder`, with `ppm`, `cls`, `image_uri` and `status`.

    The status is 'ok', or the first of 'bad_shard', 'no_image', 'no_class' and 'bad_image' that
    applies. Only valid PPM files are usable; other image formats are passed through undecoded.
    """

    def get_member(extension: str) -> Column:
        return try_element_at("members", lit(extension))

    status = (
        when(isnotnull("error"), "bad_shard")
        .when(isnull("ppm"), "no_image")
        .when(isnull("cls"), "no_class")
        .when(~pictures.is_valid_ppm("ppm"), "bad_image")
        .otherwise("ok")
    )
    samples = read_shards(spark, folder).select(
        *["shard_path", "sample_key", "error"],
        get_member("uri").cast("string").alias(KEY),
        coalesce(*map(get_member, IMAGE_EXTENSIONS)).alias("ppm"),
        parse_integer(get_member("cls").cast("string")).try_cast("int").alias("cls"),
    )
    return samples.withColumn("status", status)


def audit_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Report each sample's status and image size in bytes, plus channel sums for valid samples."""
    channel_sums = pictures.channel_sums(
        when(col("status") == "ok", pictures.pixel_bytes("ppm"))
    )
    return (
        read_samples(spark, folder)
        .withColumns({"byte_length": length("ppm"), "sums": channel_sums})
        .withColumns(
            {
                f"{channel}_sum": col("sums")[i]
                for i, channel in enumerate(["red", "green", "blue"])
            }
        )
        .drop("ppm", "sums")
    )


def archive_images(
    spark: SparkSession, images: Source, output: str, shard_size: int = SHARD_SIZE
) -> Version:
    """Pack every image unmodified, with its URI, so the shards can be used in place of the table."""
    df = read_source(spark, images)
    members = {"uri": col(KEY), "ppm": col("ppm"), "cls": col("cls").cast("string")}
    return write_shards(
        df.select(KEY, lit("all").alias("split")), df, members, output, shard_size
    )


def image_shard_prepare(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard the labelled images and return each image's split, sample key and shard path."""
    shards = prepare_shards(
        spark, load_images(spark, sf_dir), new_scratch_path(spark, "shards")
    )
    columns = [
        KEY,
        "source_set",
        "split",
        "sample_key",
        "shard_path",
        "cls",
        "byte_length",
    ]
    return read_index(spark, shards).select(*columns)


def tar_shard_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all images as tar shards, then read them back and audit them."""
    shards = archive_images(
        spark, load_images(spark, sf_dir), new_scratch_path(spark, "archive")
    )
    columns = [KEY, "status", "cls", "byte_length", "red_sum", "green_sum", "blue_sum"]
    return audit_shards(spark, shards.folder).select(*columns)
