"""Build a dirty copy of the tables. All corruption is synthetic and injected for the tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN

# Per table: the non-nullable columns, and a skew column in which one hot key gets a third of the
# rows. If the skew column is None, duplicates of one row make up a third of the rows instead.
_TABLES = {
    "taxi_trips": (["unique_key"], "company"),
    "prediction_log": (
        ["prediction_id", "model_name", "example_key", "scored_at"],
        None,
    ),
    "bike_rentals": (["rental_id", "loaded_at"], None),
    "daily_weather": (["obs_date", "weather_station"], "prcp"),
    "bike_rides": (["ride_id", "data_dir", "file_name"], "ts"),
    "evaluated_rides": ([], None),
    "file_lines": (["line_id", "feed", "file_path", "line_no", "line_text"], ""),
    "issues": (["issue_id"], "issue_body"),
    "images": (["image_uri", "source_set"], "cls"),
    "photo_messages": (["message_id", "received_at"], None),
    "training_runs": (["run_id", "study_id", "trial_id", "started_at"], "study_id"),
    "storage_events": (
        [
            "event_id",
            "bucket_name",
            "object_name",
            "metageneration",
            "time_created",
            "updated",
        ],
        None,
    ),
    "events": (["event_id"], "user_id"),
    "embeddings": (["vec_id"], "label"),
}
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "0",
    "null",
    'a "b", c|d',
    "two\nlines\r\n",
    "é́😀",
    "\\",
    "～",
]
_NOISE_TOKENS = ['"', '""', ",", "|", " ", "\t", "e9", "-", "\\", "é", "\r", "NaN"]


def _corrupt_value(value, rng: random.Random, rate: float = 0.04):
    draw = rng.random()
    if draw < rate:
        return None
    if isinstance(value, dict):
        return {
            name: _corrupt_value(field_value, rng)
            for name, field_value in value.items()
        }
    if isinstance(value, list):
        return (
            []
            if draw < 2 * rate
            else [_corrupt_value(item, rng, rate / 4) for item in value]
        )
    if draw < 2 * rate and isinstance(value, float):
        return rng.choice([NAN, INF, -INF, 0.0, -value or 1.0])
    if draw < 2 * rate and isinstance(value, str):
        return rng.choice(_EDGE_CASE_STRINGS)
    if draw < 2 * rate and isinstance(value, bytes):
        return rng.choice([b"", value[:-1], value + b"\x00"])
    return value


def _corrupt_line(text: str, rng: random.Random) -> str:
    draw = rng.random()
    offset = rng.randint(0, len(text))
    if draw < 0.04:
        return text[:offset]
    return (
        text[:offset] + rng.choice(_NOISE_TOKENS) + text[offset:]
        if draw < 0.3
        else text
    )


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the tables, injecting nulls, NaN, edge-case strings, malformed lines, hot keys and duplicates."""
    for name, (non_null_columns, skew_column) in _TABLES.items():
        original = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = []
        for row in original.to_pylist():
            # Seed by row content so that duplicate rows stay identical after corruption.
            rng = random.Random(repr(row))
            rows.append(
                {
                    k: v if k in non_null_columns else _corrupt_value(v, rng)
                    for k, v in row.items()
                }
            )
            if name == "file_lines":
                rows[-1]["line_text"] = _corrupt_line(row["line_text"], rng)
        if skew_column is None:
            rows += [rows[1]] * (len(rows) // 2)
        elif skew_column:
            for row in rows[::3]:
                row[skew_column] = original[skew_column][len(rows) // 2].as_py()
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target_dir / f"{name}.parquet"
        )
