"""Check reports on small synthetic tables against hand-calculated results."""

import math
from datetime import datetime

import pytest

from modelmill.plans import messages
from modelmill.plans.bikes import reports, statistics
from modelmill.plans.issues import requests
from modelmill.plans.taxi import evaluation
from modelmill.sources.tables import write_bucketed
from modelmill.streaming import replies
from tests.support import (
    INF,
    NAN,
    NO_BROADCASTS,
    assert_same_rows,
    get_physical_plan,
    settings,
    table,
    collect_tuples,
)


def _make_ride(station, day, temperature, distance, duration, *predictions):
    return (
        station,
        day,
        temperature,
        distance,
        duration,
        [{"tables": {"value": value}} for value in predictions],
    )


NOON = datetime(2016, 1, 1, 12)
JOYFUL = ("VERY_LIKELY", "UNLIKELY", None, "POSSIBLE")
DOUBTFUL = ("very_likely", "LIKELY", None, None)
LABELS = [
    ("cat", 0.5),
    (None, 0.9),
    ("dog", 1.0),
    ("fog", NAN),
    ("owl", 0.5),
    ("elk", 0.5),
]
TABLES = {
    "evaluated_rides": (
        "start_station_id string, day_of_week string, temp_max double, euclidean double, duration double, "
        "predicted_duration array<struct<tables: struct<value: double>>>",
        [
            _make_ride("a", "1", 71.0, 5.0, 100.0, 110.0, 999.0),
            _make_ride("a", "1", 71.0, 5.0, 300.0, 330.0),
            _make_ride(None, "2", 39.0, 5.0, 190.0, 190.0),
            _make_ride(None, "2", 70.0, 5.0, 210.0, 190.0),
            _make_ride("b", None, INF, 5.0, NAN, 50.0),
            _make_ride("b", None, NAN, 5.0, None),
            _make_ride("round trip", "1", 71.0, 0.0, 1.0, 1.0),
            _make_ride("no distance", "1", 71.0, NAN, 1.0, 1.0),
        ],
    ),
    "bike_rides": (
        "euclidean double, temp_mean double, duration double",
        [
            (0.0, 5.0, 10.0),
            (9.0, 5.0, 20.0),
            (10.0, 5.0, NAN),
            (100.0, None, 40.0),
            (INF, 5.0, 50.0),
        ],
    ),
    "taxi_trips": (
        "unique_key string, fare double, tips double, company string, pickup_community_area long, "
        "trip_start_timestamp timestamp_ntz",
        [
            ("big", 10.0, 3.0, "x", 1, NOON),
            ("fifth", 10.0, 2.0, "x", 1, NOON),
            ("odd", NAN, 5.0, None, None, None),
        ],
    ),
    "prediction_log": (
        "prediction_id long, model_name string, example_key string, score double",
        [
            *[(1, "tip_month", "big", 1.0)] * 2,
            (2, "tip_month", "fifth", 0.5),
            (3, "tip_month", "big", 0.25),
            (4, "tip_years", "odd", 0.25),
            (5, "tip_years", "unknown", 0.5),
            (6, "tip_years", "big", None),
        ],
    ),
    "issues": (
        "issue_id long, issue_url string",
        [
            (1, '""https://forge.example/a/forge.example/b/7"'),
            (2, "https://Forge.example/a/"),
            (3, None),
        ],
    ),
    "photo_messages": (
        messages.MESSAGE_SCHEMA,
        [
            *[
                (
                    1,
                    NOON,
                    1,
                    [("image/png", "u")],
                    LABELS,
                    [("x", 0.25), ("y", 0.25)],
                    [JOYFUL] * 10 + [DOUBTFUL],
                )
            ]
            * 2,
            (2, NOON, 2, [("IMAGE/PNG", "u"), ("image/png", "u")], [], None, [None]),
            (3, NOON, None, [("image/png", "u")], None, None, None),
        ],
    ),
}
EXPECTED_DESCRIPTION = (
    "Results:\nScore is 1.0 for dog\nScore is 0.5 for cat\nScore is 0.5 for owl\nLogo score is 0.25 for x\n"
    "We found 10 people who are very likely experiencing joy\nWe found 10 people who are possibly experiencing surprise"
)
FACE_COUNTS = {
    (1, "joy", "VERY_LIKELY"): 10,
    (1, "surprise", "POSSIBLE"): 10,
    (1, "anger", "LIKELY"): 1,
}
MONTH_LOSS = math.log(2)
YEARS_LOSS = -math.log(0.75)
EXPECTED = {
    reports.predicted_vs_actual: [
        ("1", 220.0, 200.0, 1),
        ("2", 190.0, 200.0, 2),
        (None, 50.0, None, 3),
    ],
    reports.predicted_vs_actual_extremes: [
        (71.0, 220.0, 200.0, 1),
        (39.0, 190.0, 190.0, 2),
    ],
    reports.residual_spread: [
        ("a", math.sqrt(200), 20.0, 1),
        (None, math.sqrt(200), -10.0, 2),
        ("b", None, None, 3),
    ],
    statistics.facet_counts: [
        (0, 0, 2, 15.0),
        (1, 0, 1, None),
        (9, -1, 1, 40.0),
        (-1, 0, 1, 50.0),
    ],
    evaluation.sliced_auc_approx: [
        ("tip_month", 1, 2, 1, 0.5),
        ("tip_years", None, 0, 1, None),
    ],
    evaluation.calibration_histogram: [
        *[
            ("tip_month", *slice_key, *bucket_stats)
            for slice_key in (("overall", None), ("hour", 12))
            for bucket_stats in ((9, 1, 1.0, 1.0), (5, 1, 0.5, 0.0), (2, 1, 0.25, 1.0))
        ],
        *[("tip_years", spec, None, 2, 1, 0.25, 0.0) for spec in ("overall", "hour")],
    ],
    evaluation.model_comparison: [
        (
            "overall",
            None,
            3,
            1,
            1 / 3,
            1.0,
            2 / 3,
            MONTH_LOSS,
            YEARS_LOSS,
            YEARS_LOSS - MONTH_LOSS,
        ),
        ("company", "x", 3, 0, 1 / 3, None, None, MONTH_LOSS, None, None),
        ("company", None, 0, 1, None, 1.0, None, None, YEARS_LOSS, None),
    ],
    requests.url_rewrite: [
        (1, "https://api.forge.example/repos/b/7", "7", True),
        (2, "https://Forge.example/a/", "", False),
        (3, None, None, False),
    ],
    messages.media_type_filter: [(1, "accepted"), (2, "unsupported"), (3, "no_media")],
    messages.annotation_summary: [
        (1, EXPECTED_DESCRIPTION),
        (2, "Results: No labels found."),
        (3, "Results: No labels found."),
    ],
    messages.likelihood_counts: [
        (
            message_id,
            emotion,
            likelihood,
            FACE_COUNTS.get((message_id, emotion, likelihood), 0),
        )
        for message_id in (1, 2, 3)
        for emotion in ("joy", "anger", "sorrow", "surprise")
        for likelihood in ("VERY_LIKELY", "LIKELY", "POSSIBLE")
    ],
    messages.top_annotations: [
        (1, "label", 1, 2, "dog", 1.0),
        (1, "label", 2, 0, "cat", 0.5),
        (1, "label", 3, 4, "owl", 0.5),
        (1, "logo", 1, 0, "x", 0.25),
        *[(1, "face", position + 1, position, None, None) for position in range(10)],
        (2, "face", 1, 0, None, None),
    ],
    replies.stream_photo_replies: [
        (1, EXPECTED_DESCRIPTION),
        (2, "We are not able to process this type of attachment."),
        (3, "No media attachments found."),
    ],
}


@pytest.fixture(scope="module")
def worked_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for name, (schema, rows) in TABLES.items():
        table(spark, schema, rows).selectExpr("*", "0D AS ts").coalesce(
            1
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, worked_tables, query):
    assert_same_rows(collect_tuples(query(spark, worked_tables)), EXPECTED[query])


def test_residual_uses_first_nested_prediction(spark, worked_tables):
    rows = collect_tuples(
        reports.nested_prediction(spark, worked_tables).select(
            "predicted", "actual", "residual"
        )
    )
    assert [rows[0], *rows[3:6]] == [
        (110, 100, 10),
        (190, 210, -20),
        (50, None, None),
        (None, None, None),
    ]


def test_extreme_temperature_filter_is_pushed_down(spark, worked_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "Or(GreaterThan(temp_max,70.0)" in get_physical_plan(
            reports.predicted_vs_actual_extremes(spark, worked_tables)
        )


def test_bucketed_join_shuffles_only_unbucketed_side(spark, worked_tables):
    trips = write_bucketed(
        spark.read.parquet(f"{worked_tables}/taxi_trips.parquet"), "unique_key", "trips"
    )
    with settings(spark, NO_BROADCASTS):
        joined = trips.join(
            table(spark, "unique_key string", [("big",)]), "unique_key", "semi"
        )
        assert get_physical_plan(joined).count("Exchange") == 1 and joined.count() == 1
