"""Photo message pipelines: reports on vision service annotations, and reply generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
)

from modelmill.functions import annotations
from modelmill.functions.columns import named
from modelmill.functions.delimited import join_quoted
from modelmill.session import new_scratch_path
from modelmill.sources.csv_records import ValueList, encode_fields
from modelmill.sources.tables import (
    Source,
    load_table,
    materialize,
    read_csv,
    read_source,
    write_csv,
)

KEY = "message_id"
LABELS = "label_annotations"
LOGOS = "logo_annotations"
FACES = "face_annotations"

_SCORED_ANNOTATIONS_TYPE = "array<struct<description: string, score: double>>"
_FACE_FIELDS = ", ".join(
    f"{emotion}_likelihood: string" for emotion in annotations.EMOTIONS
)
MESSAGE_SCHEMA = (
    "message_id long, received_at timestamp_ntz, num_media int, "
    "attachments array<struct<content_type: string, url: string>>, "
    f"{LABELS} {_SCORED_ANNOTATIONS_TYPE}, {LOGOS} {_SCORED_ANNOTATIONS_TYPE}, {FACES} array<struct<{_FACE_FIELDS}>>"
)

# Supported attachment content types, and fallback replies for all other messages.
IMAGE_TYPES = ("image/jpeg", "image/png", "image/jpg")
NO_MEDIA_REPLY = "No media attachments found."
UNSUPPORTED_REPLY = "We are not able to process this type of attachment."

_LABEL_LISTS = (
    ValueList("labels"),
    ValueList("positions", "long"),
    ValueList("scores", "double"),
)


def media_status() -> Column:
    """Classify a message as 'no_media', 'accepted' or 'unsupported' based on its first attachment."""
    is_image = get("attachments", 0)["content_type"].isin(*IMAGE_TYPES)
    attachment_status = when(is_image, "accepted").otherwise("unsupported")
    return when(col("num_media") > 0, attachment_status).otherwise("no_media")


def build_reply_text() -> Column:
    """Build the reply to a message: a photo description or a fallback reply."""
    status = media_status()
    return (
        when(status == "no_media", NO_MEDIA_REPLY)
        .when(status == "unsupported", UNSUPPORTED_REPLY)
        .otherwise(annotations.describe_photo(LABELS, LOGOS, FACES))
    )


def export_labels(spark: SparkSession, messages: Source, output: str) -> DataFrame:
    """Write each message's valid labels, positions and scores as CSV lists to `<output>/labels`.

    Returns each message's `csv_line`.
    """
    valid_labels = col("kept")
    # Drop empty descriptions: a list with one empty item is indistinguishable from an empty list in CSV.
    non_empty_labels = F.filter(
        annotations.filter_valid_annotations(LABELS), lambda a: a["description"] != ""
    )
    label_lists = (
        read_source(spark, messages)
        .withColumn("kept", non_empty_labels)
        .select(
            KEY,
            "num_media",
            valid_labels["description"].alias("labels"),
            valid_labels["list_position"].alias("positions"),
            valid_labels["score"].alias("scores"),
        )
    )
    encoded_df = materialize(
        label_lists.select(
            *named(encode_fields(label_lists, label_lists.columns))
        ).distinct(),
        "label-fields",
    )
    write_csv(encoded_df, f"{output}/labels")
    csv_line = join_quoted(array(*encoded_df.columns))
    return encoded_df.select(col(KEY).cast("long"), csv_line.alias("csv_line"))


def read_exported_labels(spark: SparkSession, output: str) -> DataFrame:
    """Read the CSV written by `export_labels` and parse its list fields."""
    schema = (
        "message_id long, num_media int, labels string, positions string, scores string"
    )
    raw_fields = {field.name: coalesce(field.name, lit("")) for field in _LABEL_LISTS}
    exported_df = read_csv(spark, f"{output}/labels", schema)
    return exported_df.withColumns(
        {field.name: field.parse(raw_fields) for field in _LABEL_LISTS}
    )


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `photo_messages` table. Redelivered messages appear as duplicate rows."""
    return load_table(spark, data_dir, "photo_messages")


def media_type_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each message's media status, indicating whether its first attachment is supported."""
    return (
        load_messages(spark, sf_dir)
        .select(KEY, media_status().alias("media_status"))
        .distinct()
    )


def annotation_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each message's annotations, regardless of attachment type."""
    summary = annotations.describe_photo(LABELS, LOGOS, FACES).alias("summary")
    return load_messages(spark, sf_dir).select(KEY, summary).distinct()


def csv_encode_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each message's labels as one CSV line with list fields."""
    return export_labels(
        spark, load_messages(spark, sf_dir), new_scratch_path(spark, "labels")
    )


def likelihood_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count faces per message, emotion and likelihood, including zero counts."""
    combinations = [
        (e, level) for e in annotations.EMOTIONS for level in annotations.LIKELIHOODS
    ]
    counts = {
        f"{e}_{level}": annotations.face_count(FACES, e, level)
        for e, level in combinations
    }
    entries = [
        struct(
            lit(emotion).alias("emotion"),
            lit(level).alias("likelihood"),
            col(name).alias("face_count"),
        )
        for (emotion, level), name in zip(combinations, counts)
    ]
    messages = load_messages(spark, sf_dir).select(KEY, *named(counts)).distinct()
    return messages.select(KEY, inline(array(*entries)))


def top_annotations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three labels, the top logo and the first ten faces for each message."""

    def add_kind_and_rank(kind: str, entries: Column) -> Column:
        return transform(
            entries,
            lambda entry, index: struct(
                lit(kind).alias("kind"),
                (index + 1).alias("kept_rank"),
                *[
                    entry[name].alias(name)
                    for name in ("list_position", "description", "score")
                ],
            ),
        )

    def to_unscored_annotation(_: Column, index: Column) -> Column:
        null_fields = {
            "description": lit(None).cast("string"),
            "score": lit(None).cast("double"),
        }
        return struct(index.alias("list_position"), *named(null_fields))

    top_entries = concat(
        add_kind_and_rank(
            "label", annotations.best_annotations(LABELS, annotations.MAX_LABELS)
        ),
        add_kind_and_rank(
            "logo", annotations.best_annotations(LOGOS, annotations.MAX_LOGOS)
        ),
        add_kind_and_rank(
            "face", transform(annotations.first_faces(FACES), to_unscored_annotation)
        ),
    )
    messages = (
        load_messages(spark, sf_dir)
        .select(KEY, top_entries.alias("kept"))
        .dropDuplicates([KEY])
    )
    return messages.select(KEY, inline("kept"))
