"""Select and format the label, logo and face annotations returned by a vision service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_sort,
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    size,
    transform,
    when,
)

from modelmill.functions.columns import as_column, bind
from modelmill.functions.numbers import is_finite, plain_decimal

# Emotions rated for each face, and the reportable likelihood levels mapped to their reply text.
EMOTIONS = ("joy", "anger", "sorrow", "surprise")
LIKELIHOODS = {"VERY_LIKELY": "very likely", "LIKELY": "likely", "POSSIBLE": "possibly"}

# Maximum number of annotations of each type used in a photo description.
MAX_LABELS = 3
MAX_FACES = 10
MAX_LOGOS = 1


def _coalesce_to_empty_array(items: Column | str) -> Column:
    return coalesce(items, array())


def filter_valid_annotations(annotations: Column | str) -> Column:
    """Keep entries with a description and a finite score, adding their original `list_position`."""
    indexed = transform(
        _coalesce_to_empty_array(annotations),
        lambda entry, position: entry.withField("list_position", position),
    )
    return F.filter(
        indexed,
        lambda entry: entry["description"].isNotNull() & is_finite(entry["score"]),
    )


def best_annotations(annotations: Column | str, limit: int) -> Column:
    """Return the top `limit` valid annotations by score, breaking ties by list position."""

    def compare(left: Column, right: Column) -> Column:
        return (
            when(left["score"] > right["score"], -1)
            .when(left["score"] < right["score"], 1)
            .otherwise(left["list_position"] - right["list_position"])
        )

    return F.slice(array_sort(filter_valid_annotations(annotations), compare), 1, limit)


def first_faces(faces: Column | str, limit: int = MAX_FACES) -> Column:
    """Return the first `limit` faces in list order, since faces have no score to rank by."""
    return F.slice(_coalesce_to_empty_array(faces), 1, limit)


def face_count(faces: Column | str, emotion: str, likelihood: str) -> Column:
    """Count the faces that show the emotion at exactly the given likelihood."""
    levels = _coalesce_to_empty_array(as_column(faces)[f"{emotion}_likelihood"])
    return size(levels) - size(array_remove(levels, likelihood))


def _format_score_lines(annotations: Column, prefix: str) -> Column:
    return transform(
        annotations,
        lambda entry: concat(
            lit(prefix),
            plain_decimal(entry["score"]),
            lit(" for "),
            entry["description"],
        ),
    )


def _format_emotion_lines(faces: Column) -> Column:
    lines = []
    for likelihood, display_text in LIKELIHOODS.items():
        for emotion in EMOTIONS:
            count = face_count(faces, emotion, likelihood)
            template = (
                f"\nWe found %d people who are {display_text} experiencing {emotion}"
            )
            lines.append(when(count > 0, format_string(template, count)))
    return array(*lines)


def describe_photo(
    labels: Column | str, logos: Column | str, faces: Column | str
) -> Column:
    """Build a description with one line each for the top labels, top logo and detected emotions."""
    lines = concat_ws(
        "",
        _format_score_lines(best_annotations(labels, MAX_LABELS), "\nScore is "),
        _format_score_lines(best_annotations(logos, MAX_LOGOS), "\nLogo score is "),
        bind(first_faces(faces), _format_emotion_lines),
    )
    body = bind(
        lines, lambda text: when(text == "", " No labels found.").otherwise(text)
    )
    return concat(lit("Results:"), body)
