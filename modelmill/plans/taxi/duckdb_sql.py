"""DuckDB statements of what the taxi queries return, to check them against."""

from __future__ import annotations

from modelmill.plans.duckdb_sql import (
    VALUE_STATISTICS,
    divergence_term,
    feed_fields,
    feed_records,
    finite,
    integer,
    unpivot_sql,
    number,
)
from modelmill.plans.taxi.ingest import DOMAINS, REQUIRED_FIELDS
from modelmill.plans.taxi.schema import (
    MEASURE_COLUMNS,
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    TRIP_CSV,
    ZONE_COLUMNS,
)

_FIELD_TYPES = {field.name: field.kind for field in TRIP_CSV.features}


def tip_label_sql(ratio: float) -> str:
    """1 where the tip exceeds this share of the fare."""
    return f"""(NOT isnan(coalesce(tips, 0)) AND NOT isnan(coalesce(fare, 0))
        AND coalesce(tips, 0) > coalesce(fare, 0) * {ratio}::DOUBLE)::INTEGER"""


TRIP_RECORDS = feed_records("taxi", _FIELD_TYPES, header=True)
TYPED_TRIPS = f"SELECT * EXCLUDE (line_id) FROM ({TRIP_RECORDS})"


def _build_field_checks(position: int, name: str, kind: str) -> dict[str, str]:
    text, checks = f"fields[{position}]", {}
    if name in REQUIRED_FIELDS:
        checks["missing"] = f"{text} = ''"
    if kind != "string":
        checks["wrong_type"] = (
            f"{text} <> '' AND {(integer if kind == 'long' else number)(text)} IS NULL"
        )
    if name in DOMAINS:
        checks["out_of_domain"] = (
            f"{text} <> '' AND {text} NOT IN {tuple(DOMAINS[name])}"
        )
    return checks


_FIELD_ANOMALIES = " ".join(
    f"UNION ALL SELECT file_path, '{name}', '{anomaly}' FROM lines WHERE {condition}"
    for position, (name, kind) in enumerate(_FIELD_TYPES.items(), 1)
    for anomaly, condition in _build_field_checks(position, name, kind).items()
)

FILE_ANOMALIES = f"""
WITH lines AS MATERIALIZED ({feed_fields("taxi", 18, header=True)})
SELECT *, count(*) AS line_count FROM (
    SELECT file_path, '*' AS feature, 'field_count' AS anomaly FROM lines WHERE fields IS NULL
    {_FIELD_ANOMALIES})
GROUP BY ALL"""

_CALENDAR_EXPRESSIONS = """month(started) AS trip_start_month, hour(started) AS trip_start_hour,
    dayofweek(started) + 1 AS trip_start_day, floor(epoch(started))::BIGINT AS trip_start_timestamp"""
_TRIPS_WITH_START_TIME = (
    "(SELECT * RENAME (trip_start_timestamp AS started) FROM taxi_trips)"
)

CALENDAR_FIELDS = (
    f"SELECT unique_key, {_CALENDAR_EXPRESSIONS} FROM {_TRIPS_WITH_START_TIME}"
)

USABLE_TRIPS = f"""
SELECT unique_key, pickup_community_area::VARCHAR AS pickup_community_area, fare, {_CALENDAR_EXPRESSIONS},
    pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude, trip_miles,
    pickup_census_tract::VARCHAR AS pickup_census_tract,
    dropoff_census_tract::VARCHAR AS dropoff_census_tract, payment_type, company,
    trip_seconds::DOUBLE AS trip_seconds, dropoff_community_area::VARCHAR AS dropoff_community_area,
    tips
FROM {_TRIPS_WITH_START_TIME} WHERE pickup_latitude IS NOT NULL"""


def trips_between_sql(after: str, before: str) -> str:
    """The usable trips strictly between two dates."""
    return f"""SELECT * FROM ({USABLE_TRIPS}) WHERE trip_start_timestamp > epoch(DATE '{after}')
        AND trip_start_timestamp < epoch(DATE '{before}')"""


LAST_MONTH_TRIPS = trips_between_sql("2016-02-01", "2016-03-01")

_MEASURES = "fare pickup_latitude pickup_longitude dropoff_latitude dropoff_longitude trip_miles trip_seconds tips"
EXPORTED_TRIPS = f"""
SELECT * EXCLUDE (unique_key)
    REPLACE (nullif(translate(payment_type, chr(13) || chr(10), '  '), '') AS payment_type,
        nullif(translate(company, chr(13) || chr(10), '  '), '') AS company,
        {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in _MEASURES.split())})
FROM ({USABLE_TRIPS})"""

TIP_LABELS = f"""
SELECT unique_key, {tip_label_sql(0.2)} AS generous_tip, {tip_label_sql(0.05)} AS modest_tip
FROM taxi_trips"""

FILLED_TRIPS = """
SELECT unique_key, coalesce(trip_miles, 0) AS trip_miles, coalesce(fare, 0) AS fare,
    coalesce(trip_seconds, 0) AS trip_seconds, coalesce(payment_type, '') AS payment_type,
    coalesce(company, '') AS company
FROM taxi_trips"""

NUMERIC_STATISTICS = f"""
SELECT feature, {VALUE_STATISTICS}
FROM ({unpivot_sql("taxi_trips", NUMERIC_COLUMNS, finite("{}::DOUBLE"))}) GROUP BY feature"""

LOWEST_KEY_TRIPS = """
SELECT unique_key, floor(epoch(trip_start_timestamp))::BIGINT AS trip_start_timestamp,
    fare, tips, payment_type, company
FROM taxi_trips WHERE pickup_latitude IS NOT NULL ORDER BY unique_key LIMIT 10000"""

CONFORMED_TRIPS = """
SELECT unique_key, nullif(hour(trip_start_timestamp), 0) AS trip_start_hour,
    nullif(trip_seconds, 0) AS trip_seconds, nullif(trip_miles, 0) AS trip_miles,
    nullif(fare, 0) AS fare, nullif(tips, 0) AS tips, nullif(payment_type, '') AS payment_type,
    nullif(company, '') AS company, NULL::DOUBLE AS tolls
FROM taxi_trips"""

CALENDAR_IDS = """
SELECT unique_key, coalesce(hour(trip_start_timestamp), 0)::INTEGER AS hour_id,
    coalesce(dayofweek(trip_start_timestamp) + 1, 0)::INTEGER AS day_id,
    coalesce(nullif(month(trip_start_timestamp), 12), 0)::INTEGER AS month_id
FROM taxi_trips"""

VOCABULARIES = f"""
SELECT feature, value AS feature_value,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1)::INTEGER AS value_id,
    count(*) AS frequency
FROM ({unpivot_sql("taxi_trips", CATEGORICAL_COLUMNS, "coalesce({}, '')")})
GROUP BY feature, value QUALIFY value_id < 1000"""


def _z_score_sql(name: str) -> str:
    value = f"coalesce({finite(f'{name}::DOUBLE')}, 0)"
    deviation = f"coalesce(nullif(stddev_pop({value}) OVER (), 0), 1)"
    return f"({value} - avg({value}) OVER ()) / {deviation} AS {name}_xf"


_Z_SCORES = ", ".join(map(_z_score_sql, MEASURE_COLUMNS))

SCALED_MEASURES = f"SELECT unique_key, {_Z_SCORES} FROM taxi_trips"

CARD_TIP_EXAMPLES = f"""
SELECT unique_key, {_Z_SCORES}, coalesce(company, '') AS company_xf,
    coalesce(payment_type = 'Credit Card', false)::INTEGER AS by_card_xf, {tip_label_sql(0.05)} AS tips_xf
FROM taxi_trips"""

FREQUENT_VALUES = f"""
WITH cells AS ({unpivot_sql("taxi_trips", [*CATEGORICAL_COLUMNS, *ZONE_COLUMNS], "{}::VARCHAR")}),
totals AS (
    SELECT feature, count(*) - count(value) AS missing_count,
        count(DISTINCT value) AS distinct_count, avg(length(value)) AS mean_length
    FROM cells GROUP BY feature),
ranked AS (
    SELECT feature,
        row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value)::INTEGER AS value_rank,
        value AS feature_value, count(*) AS frequency
    FROM cells WHERE value IS NOT NULL GROUP BY feature, value)
SELECT * FROM ranked JOIN totals USING (feature) WHERE value_rank <= 20"""

_MONTH = "strftime(trip_start_timestamp, '%Y-%m') AS batch_month"

NEW_CATEGORIES = f"""
WITH cells AS (SELECT * FROM ({unpivot_sql("taxi_trips", CATEGORICAL_COLUMNS, "{}", _MONTH)}) WHERE value IS NOT NULL),
newer AS (
    SELECT batch_month, feature, value AS feature_value, count(*) AS row_count,
        count(*) / sum(count(*)) OVER (PARTITION BY batch_month, feature) AS row_share
    FROM cells WHERE batch_month >= '2016-01' GROUP BY batch_month, feature, value)
SELECT * FROM newer WHERE NOT EXISTS (
    SELECT 1 FROM cells
    WHERE cells.batch_month < '2016-01' AND cells.feature = newer.feature AND value = feature_value)"""

MONTHLY_CATEGORY_DRIFT = f"""
WITH cells AS (
    SELECT * FROM ({unpivot_sql("taxi_trips", [*CATEGORICAL_COLUMNS, "pickup_community_area"], "{}::VARCHAR", _MONTH)})
    WHERE batch_month IS NOT NULL),
pairs AS (
    SELECT batch_month, feature,
        lag(batch_month) OVER (PARTITION BY feature ORDER BY batch_month) AS baseline_month
    FROM cells GROUP BY batch_month, feature QUALIFY baseline_month IS NOT NULL),
counts AS (
    SELECT pairs.*, count(value) FILTER (cells.batch_month = baseline_month) AS before,
        count(value) FILTER (cells.batch_month = pairs.batch_month) AS after
    FROM pairs JOIN cells
        ON cells.feature = pairs.feature AND cells.batch_month IN (pairs.batch_month, baseline_month)
    GROUP BY pairs.batch_month, pairs.feature, baseline_month, value),
shares AS (
    SELECT *, before / nullif(sum(before) OVER pair, 0) AS p, after / nullif(sum(after) OVER pair, 0) AS q
    FROM counts WINDOW pair AS (PARTITION BY batch_month, feature))
SELECT batch_month, feature, baseline_month,
    sum({divergence_term("p", "q")}) FILTER (p + q IS NOT NULL) AS divergence,
    coalesce(divergence >= 0.01, false) AS drifted
FROM shares GROUP BY batch_month, feature, baseline_month"""

LOGGED_EXAMPLES = f"""
SELECT model_name, scored_at, score, company, fare, pickup_community_area, {tip_label_sql(0.2)} AS label,
    hour(trip_start_timestamp)::INTEGER AS start_hour,
    (dayofweek(trip_start_timestamp) + 1)::INTEGER AS start_day,
    month(trip_start_timestamp)::INTEGER AS start_month,
    (score >= 0.5)::INTEGER AS predicted,
    -ln(greatest(CASE label WHEN 1 THEN score ELSE 1 - score END, 1e-15)) AS loss
FROM (SELECT DISTINCT * FROM prediction_log) JOIN taxi_trips ON example_key = unique_key
WHERE score BETWEEN 0 AND 1"""

_HOURLY_EXAMPLES = f"""
SELECT *, 'overall' AS slice_spec, NULL::INTEGER AS trip_start_hour FROM ({LOGGED_EXAMPLES})
UNION ALL SELECT *, 'hour', start_hour FROM ({LOGGED_EXAMPLES})"""

# The rank-sum form of the ROC area, over rows that carry the mean rank of their score.
_ROC_AUC = """(sum(mean_rank * label) - sum(label) * (sum(label) + 1) / 2)
    / nullif(sum(label) * sum(1 - label), 0)"""


def _mean_rank_sql(keys: str) -> str:
    return f"""rank() OVER (PARTITION BY {keys} ORDER BY score)
        + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS mean_rank"""


_SLICE_COLUMNS = (
    "model_name, slice_spec, trip_start_hour, trip_start_day, trip_start_month, company"
)

SLICE_METRICS = f"""
WITH examples AS (SELECT * RENAME (company AS firm) FROM ({LOGGED_EXAMPLES})),
sliced AS (
    SELECT *, 'overall' AS slice_spec, NULL::INTEGER AS trip_start_hour,
        NULL::INTEGER AS trip_start_day, NULL::INTEGER AS trip_start_month,
        NULL::VARCHAR AS company FROM examples
    UNION ALL SELECT *, 'hour', start_hour, NULL, NULL, NULL FROM examples
    UNION ALL SELECT *, 'company', NULL, NULL, NULL, firm FROM examples
    UNION ALL SELECT *, 'day_month', NULL, start_day, start_month, NULL FROM examples
    UNION ALL SELECT *, 'hour_12', 12, NULL, NULL, NULL FROM examples WHERE start_hour = 12
    UNION ALL SELECT *, 'day_hour_12', 12, start_day, NULL, NULL FROM examples WHERE start_hour = 12)
SELECT {_SLICE_COLUMNS}, count(*) AS example_count, avg(label) AS label_mean, avg(score) AS score_mean,
    avg((predicted = label)::INTEGER) AS accuracy,
    sum(predicted * label) / nullif(sum(predicted), 0) AS "precision",
    sum(predicted * label) / nullif(sum(label), 0) AS recall,
    avg(loss) AS log_loss, {_ROC_AUC} AS au_roc
FROM (SELECT *, {_mean_rank_sql(_SLICE_COLUMNS)} FROM sliced) GROUP BY {_SLICE_COLUMNS}"""

CLASSIFIER_DECISIONS = f"""
WITH ranked AS (
    SELECT *, {_mean_rank_sql("model_name")},
        avg(label) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here
    FROM ({LOGGED_EXAMPLES}))
SELECT model_name, count(*) AS example_count, {_ROC_AUC} AS au_roc,
    avg(precision_here) FILTER (label = 1) AS au_prc, avg(loss) AS log_loss,
    sum(predicted * label) / nullif(sum(predicted), 0) AS "precision",
    sum(predicted * label) / nullif(sum(label), 0) AS recall,
    2 * sum(predicted * label) / nullif(sum(predicted + label), 0) AS f1_score,
    coalesce(au_prc >= 0.9, false) AS deploy
FROM ranked GROUP BY model_name"""

BINNED_ROC_AUC = f"""
WITH binned AS (SELECT * REPLACE (floor(score * 16384) AS score) FROM ({LOGGED_EXAMPLES}))
SELECT model_name, pickup_community_area, sum(label)::BIGINT AS positive_count,
    sum(1 - label)::BIGINT AS negative_count, {_ROC_AUC} AS au_roc
FROM (SELECT *, {_mean_rank_sql("model_name, pickup_community_area")} FROM binned) GROUP BY ALL"""

THRESHOLD_CURVES = f"""
WITH tried AS (
    SELECT *, score >= threshold_pct / 100 AS hit
    FROM (SELECT *, unnest(range(101))::INTEGER AS threshold_pct FROM ({_HOURLY_EXAMPLES})))
SELECT model_name, slice_spec, trip_start_hour, threshold_pct,
    count(*) FILTER (hit AND label = 1) AS tp, count(*) FILTER (hit AND label = 0) AS fp,
    count(*) FILTER (NOT hit AND label = 0) AS tn, count(*) FILTER (NOT hit AND label = 1) AS fn,
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    fp / nullif(fp + tn, 0) AS false_positive_rate, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
FROM tried GROUP BY model_name, slice_spec, trip_start_hour, threshold_pct"""

OPERATING_POINTS = f"""
WITH counts AS (
    SELECT DISTINCT model_name, score AS threshold, sum(label) OVER from_top AS tp,
        count(*) OVER from_top AS hits, sum(label) OVER (PARTITION BY model_name) AS positives
    FROM ({LOGGED_EXAMPLES}) WINDOW from_top AS (PARTITION BY model_name ORDER BY score DESC)),
points AS (
    SELECT model_name, threshold, tp / hits AS "precision", tp / positives AS recall,
        2 * tp / (hits + positives) AS f1_score
    FROM counts WHERE positives > 0),
chosen AS (
    SELECT model_name, 'confidence' AS rule_name,
        min(threshold) FILTER (threshold >= 0.5) AS threshold FROM points GROUP BY model_name
    UNION ALL
    SELECT model_name, 'recall_at_precision',
        arg_max(threshold, (recall, threshold)) FILTER ("precision" >= 0.9) FROM points GROUP BY 1
    UNION ALL
    SELECT model_name, 'precision_at_recall',
        arg_max(threshold, ("precision", threshold)) FILTER (recall >= 0.9) FROM points GROUP BY 1)
SELECT * FROM chosen LEFT JOIN points USING (model_name, threshold)"""

CALIBRATION_BINS = f"""
SELECT model_name, slice_spec, trip_start_hour, least(floor(score * 10), 9)::INTEGER AS bin_no,
    count(*) AS example_count, avg(score) AS score_mean, avg(label) AS label_mean
FROM ({_HOURLY_EXAMPLES}) GROUP BY ALL"""

MODEL_COMPARISON = f"""
WITH examples AS (
    SELECT company, loss, (predicted = label)::INTEGER AS hit, model_name = 'tip_month' AS monthly
    FROM ({LOGGED_EXAMPLES}) WHERE model_name IN ('tip_month', 'tip_years')),
sliced AS (
    SELECT 'company' AS slice_spec, * FROM examples
    UNION ALL SELECT 'overall', * REPLACE (NULL AS company) FROM examples)
SELECT slice_spec, company,
    count(*) FILTER (monthly) AS count_month, count(*) FILTER (NOT monthly) AS count_years,
    avg(hit) FILTER (monthly) AS accuracy_month, avg(hit) FILTER (NOT monthly) AS accuracy_years,
    accuracy_years - accuracy_month AS accuracy_delta,
    avg(loss) FILTER (monthly) AS log_loss_month, avg(loss) FILTER (NOT monthly) AS log_loss_years,
    log_loss_years - log_loss_month AS log_loss_delta
FROM sliced GROUP BY slice_spec, company"""

CUSTOM_METRICS = f"""
SELECT model_name, slice_spec, trip_start_hour, count(*) AS example_count,
    avg((score - label) ** 2) AS brier_score, sum(score) / nullif(sum(label), 0) AS calibration_ratio,
    sum(fare * (predicted = label)::INTEGER) FILTER (isfinite(fare) AND fare > 0)
        / sum(fare) FILTER (isfinite(fare) AND fare > 0) AS fare_weighted_accuracy
FROM ({_HOURLY_EXAMPLES}) GROUP BY ALL"""
