"""DuckDB reference SQL used to verify the results of the bike queries."""

from __future__ import annotations

from modelmill.plans.bikes.schema import (
    NUMERIC_COLUMNS,
    RIDE_COLUMNS,
    STRING_COLUMNS,
    TYPE_OVERRIDES,
)
from modelmill.plans.duckdb_sql import (
    VALUE_STATISTICS,
    divergence_term,
    feed_fields,
    feed_records,
    finite,
    unpivot_sql,
    number,
)

_TRAIN_RIDES = "(SELECT * FROM bike_rides WHERE starts_with(file_name, 'train'))"
_FILLED_FEATURES = ", ".join(
    f"coalesce({name}, {0 if dtype == 'double' else repr('na')}) AS {name}"
    for name, dtype in RIDE_COLUMNS.items()
    if name not in ("duration", "bike_id")
)

TYPED_RIDES = f"""
SELECT regexp_extract(file_path, '(?:^|/)(train|test)[^/]*$', 1) AS split,
    coalesce(duration, 0) AS label, {_FILLED_FEATURES}
FROM ({feed_records("rides", RIDE_COLUMNS, header=True)}) WHERE split <> ''"""

COLUMN_SPECS = f"""
WITH cells AS (
    SELECT unnest({list(RIDE_COLUMNS)}) AS column_name, unnest(range(17))::INTEGER AS ordinal,
        unnest(fields) AS cell
    FROM ({feed_fields("rides", 17, header=True)}) WHERE fields IS NOT NULL),
counts AS (
    SELECT column_name, ordinal, count(*) AS row_count, count(nullif(cell, '')) AS filled,
        count({number("cell")}) AS numbers
    FROM cells GROUP BY ALL)
SELECT column_name, ordinal,
    CASE WHEN 2 * numbers > filled THEN 'numeric' ELSE 'text' END AS inferred_type,
    CASE WHEN column_name IN {tuple(TYPE_OVERRIDES)} THEN 'category' ELSE inferred_type END
        AS final_type,
    CASE column_name WHEN 'duration' THEN 'target' WHEN 'ts' THEN 'time' ELSE 'feature' END
        AS column_role,
    row_count, row_count - filled AS missing_count,
    CASE final_type WHEN 'numeric' THEN filled - numbers ELSE 0 END AS invalid_count
FROM counts"""

HALVES_BY_TIME = """
SELECT ride_id, ts, quantile_disc(ts, 0.5) OVER () AS cut_ts,
    CASE WHEN ts <= cut_ts THEN 'older' ELSE 'newer' END AS half
FROM bike_rides WHERE isfinite(ts)"""

TRAILING_WINDOWS = """
SELECT DISTINCT run_date, rental_id, floor(epoch(start_date))::BIGINT AS ts, duration, start_station_id
FROM (SELECT *, unnest(['2019-06-01', '2019-06-08', '2019-06-15']::DATE[]) AS run_date FROM bike_rentals)
WHERE loaded_at <= run_date AND start_date <= run_date AND start_date > run_date - 28"""

_FINITE_ROUTE = (
    "isfinite(start_latitude + start_longitude + end_latitude + end_longitude)"
)
_DISTANCE = f"""CASE WHEN {_FINITE_ROUTE} THEN 2 * 6371010 * asin(sqrt(
    sin(radians(end_latitude - start_latitude) / 2) ** 2
    + cos(radians(start_latitude)) * cos(radians(end_latitude))
        * sin(radians(end_longitude - start_longitude) / 2) ** 2)) END"""
_ROUTE = f"""CASE WHEN {_FINITE_ROUTE} THEN printf('POINT(%g %g)POINT(%g %g)',
    round(start_longitude * 100)::BIGINT / 100, round(start_latitude * 100)::BIGINT / 100,
    round(end_longitude * 100)::BIGINT / 100, round(end_latitude * 100)::BIGINT / 100) END"""

RENTAL_DISTANCES = (
    f"SELECT DISTINCT rental_id, {_DISTANCE} AS euclidean FROM bike_rentals"
)
RENTAL_ROUTES = f"SELECT DISTINCT rental_id, {_ROUTE} AS loc_cross FROM bike_rentals"

RENTAL_WEATHER = """
SELECT DISTINCT rental_id, obs_date, prcp, temp_max, temp_min, temp_mean, dewp
FROM bike_rentals JOIN daily_weather ON obs_date = start_date::DATE AND weather_station = 'WX01'"""

RIDES_OF_RENTALS = f"""
SELECT DISTINCT rental_id, duration::DOUBLE AS duration, end_station_id::VARCHAR AS end_station_id,
    bike_id::VARCHAR AS bike_id, floor(epoch(start_date)) AS ts,
    (dayofweek(start_date) + 1)::VARCHAR AS day_of_week, start_station_id::VARCHAR AS start_station_id,
    start_latitude, start_longitude, end_latitude, end_longitude,
    {_DISTANCE} AS euclidean, {_ROUTE} AS loc_cross, prcp, temp_max, temp_min, temp_mean, dewp
FROM bike_rentals JOIN daily_weather ON obs_date = start_date::DATE AND weather_station = 'WX01'
WHERE duration BETWEEN 1 AND 7200"""

_SPLIT = "data_dir, regexp_extract(file_name, '^(train|test)') AS split"

NUMERIC_STATISTICS = f"""
SELECT data_dir, split, feature, {VALUE_STATISTICS}
FROM ({unpivot_sql("bike_rides", NUMERIC_COLUMNS, finite("{}"), _SPLIT)}) WHERE split <> '' GROUP BY ALL"""


def _bin_index_sql(value: str, low: str, high: str) -> str:
    return f"""CASE WHEN {value} < {low} THEN -1 WHEN {value} > {high} THEN 10
        WHEN {value} = {low} THEN 0
        WHEN {value} IS NOT NULL THEN least(floor(10 * ({value} - {low}) / ({high} - {low})), 9)
    END::INTEGER"""


HISTOGRAMS = f"""
WITH ranged AS (
    SELECT *, min(value) OVER own AS min_value, max(value) OVER own AS max_value
    FROM ({unpivot_sql("bike_rides", NUMERIC_COLUMNS, finite("{}"), "data_dir")}) WHERE value IS NOT NULL
    WINDOW own AS (PARTITION BY data_dir, feature))
SELECT data_dir, feature, bin_no, min_value, max_value,
    count(*) FILTER ({_bin_index_sql("value", "min_value", "max_value")} = bin_no) AS row_count
FROM (SELECT *, unnest(range(10))::INTEGER AS bin_no FROM ranged) GROUP BY ALL"""

DISTANCE_BY_TEMPERATURE = f"""
WITH rides AS (
    SELECT {finite("euclidean")} AS x, {finite("temp_mean")} AS y, {finite("duration")} AS duration
    FROM bike_rides),
binned AS (
    SELECT duration, coalesce({_bin_index_sql("x", "min(x) OVER ()", "max(x) OVER ()")}, -1) AS distance_bin,
        coalesce({_bin_index_sql("y", "min(y) OVER ()", "max(y) OVER ()")}, -1) AS temperature_bin
    FROM rides)
SELECT distance_bin, temperature_bin, count(*) AS row_count, avg(duration) AS mean_duration
FROM binned GROUP BY ALL"""

INFERRED_SCHEMAS = f"""
SELECT data_dir, feature,
    CASE WHEN bool_and(value = floor(value)) THEN 'INT' ELSE 'FLOAT' END AS feature_type,
    count(value) / count(*) AS present_fraction, count(value) = count(*) AS required,
    NULL::VARCHAR[] AS domain_values
FROM ({unpivot_sql(_TRAIN_RIDES, NUMERIC_COLUMNS, finite("{}"), "data_dir")}) GROUP BY data_dir, feature
UNION ALL
SELECT data_dir, feature, 'BYTES', count(value) / count(*), count(value) = count(*),
    CASE WHEN count(DISTINCT value) <= 100
        THEN list_sort(list(DISTINCT value) FILTER (value IS NOT NULL)) END
FROM ({unpivot_sql(_TRAIN_RIDES, STRING_COLUMNS, "{}", "data_dir")}) GROUP BY data_dir, feature"""

TRAIN_VALUES = unpivot_sql(_TRAIN_RIDES, NUMERIC_COLUMNS, finite("{}"), "data_dir")

# Drift per pair. Requires the CTEs `cells` (training values) and `pairs` (data_dir, feature, baseline_dir).
PAIR_DIVERGENCES = f"""
WITH ranged AS (
    SELECT pairs.*, min(value) AS low, max(value) AS high
    FROM pairs JOIN cells ON cells.data_dir = baseline_dir AND cells.feature = pairs.feature
    GROUP BY ALL),
counts AS (
    SELECT ranged.data_dir, ranged.feature, baseline_dir, {_bin_index_sql("value", "low", "high")} AS bin_no,
        count(value) FILTER (cells.data_dir = baseline_dir) AS before,
        count(value) FILTER (cells.data_dir = ranged.data_dir) AS after
    FROM ranged JOIN cells
        ON cells.feature = ranged.feature AND cells.data_dir IN (ranged.data_dir, baseline_dir)
    GROUP BY ALL),
shares AS (
    SELECT *, before / nullif(sum(before) OVER pair, 0) AS p, after / nullif(sum(after) OVER pair, 0) AS q
    FROM counts WINDOW pair AS (PARTITION BY data_dir, feature, baseline_dir))
SELECT data_dir, feature, baseline_dir, sum(before)::BIGINT AS baseline_count,
    sum(after)::BIGINT AS new_count,
    sum({divergence_term("p", "q")}) FILTER (p + q IS NOT NULL) AS divergence
FROM shares GROUP BY ALL"""

DRIFT_BETWEEN_VERSIONS = f"""
WITH cells AS ({TRAIN_VALUES}),
pairs AS (
    SELECT data_dir, feature, lag(data_dir) OVER (PARTITION BY feature ORDER BY data_dir) AS baseline_dir
    FROM cells GROUP BY data_dir, feature)
SELECT *, coalesce(divergence >= 0.01, false) AS drifted FROM ({PAIR_DIVERGENCES})"""

RETRAINING_DECISIONS = f"""
SELECT data_dir, any_value(baseline_dir) AS baseline_dir,
    coalesce(list(feature ORDER BY feature) FILTER (
        divergence >= CASE feature WHEN 'duration' THEN 0.01 WHEN 'euclidean' THEN 0.02 END
    ), []) AS drifted_features,
    count(feature) = 0 OR len(drifted_features) > 0 AS retrain
FROM (SELECT DISTINCT data_dir FROM {_TRAIN_RIDES})
    LEFT JOIN ({DRIFT_BETWEEN_VERSIONS}) USING (data_dir)
GROUP BY data_dir"""

VERSION_ANOMALIES = f"""
WITH rules AS (
    SELECT * EXCLUDE (data_dir) FROM ({INFERRED_SCHEMAS})
    WHERE data_dir = (SELECT min(data_dir) FROM {_TRAIN_RIDES})),
found AS (
    SELECT data_dir, feature, CASE WHEN value IS NULL AND required THEN 'missing'
        WHEN feature_type = 'INT' AND value <> floor(value) THEN 'wrong_type' END AS anomaly
    FROM ({unpivot_sql("bike_rides", NUMERIC_COLUMNS, finite("{}"), "data_dir")}) JOIN rules USING (feature)
    UNION ALL
    SELECT data_dir, feature, CASE WHEN value IS NULL AND required THEN 'missing'
        WHEN NOT list_contains(domain_values, value) THEN 'out_of_domain' END
    FROM ({unpivot_sql("bike_rides", STRING_COLUMNS, "{}", "data_dir")}) JOIN rules USING (feature))
SELECT *, count(*) AS row_count FROM found WHERE anomaly IS NOT NULL GROUP BY ALL"""

_PREDICTED_RIDES = f"""
SELECT *, {finite("predicted_duration[1].tables.value")} AS predicted, {finite("duration")} AS actual
FROM evaluated_rides"""
_ONE_WAY_RIDES = f"(SELECT * FROM ({_PREDICTED_RIDES}) WHERE {finite('euclidean')} > 0)"

RESIDUALS = f"""
SELECT start_station_id, ts, predicted, actual, predicted - actual AS residual
FROM ({_PREDICTED_RIDES})"""

MEANS_BY_WEEKDAY = f"""
SELECT day_of_week, avg(predicted) AS mean_predicted, avg(actual) AS mean_actual,
    row_number() OVER (ORDER BY avg(actual) DESC NULLS LAST, day_of_week)::INTEGER AS sort_position
FROM {_ONE_WAY_RIDES} GROUP BY day_of_week QUALIFY sort_position <= 10000"""

MEANS_BY_EXTREME_TEMPERATURE = f"""
SELECT temp_max, avg(predicted) AS mean_predicted, avg(actual) AS mean_actual,
    row_number() OVER (ORDER BY avg(actual) DESC NULLS LAST, temp_max)::INTEGER AS sort_position
FROM {_ONE_WAY_RIDES} WHERE isfinite(temp_max) AND temp_max NOT BETWEEN 40 AND 70
GROUP BY temp_max QUALIFY sort_position <= 10000"""

RESIDUALS_BY_STATION = f"""
SELECT start_station_id, stddev_samp(predicted - actual) AS residual_stddev,
    avg(predicted - actual) AS residual_mean,
    row_number() OVER (ORDER BY round(residual_stddev, 6) DESC NULLS LAST, start_station_id)::INTEGER
        AS sort_position
FROM {_ONE_WAY_RIDES} GROUP BY start_station_id QUALIFY sort_position <= 1000"""

REGRESSOR_DECISIONS = f"""
WITH rides AS (
    SELECT day_of_week, predicted AS p, actual AS y FROM ({_PREDICTED_RIDES}) WHERE p + y IS NOT NULL),
sliced AS (SELECT 'day' AS slice_spec, * FROM rides UNION ALL SELECT 'overall', NULL, p, y FROM rides)
SELECT slice_spec, day_of_week, count(*) AS example_count, avg((p - y) ** 2) AS mse,
    sqrt(mse) AS rmse, avg(abs(p - y)) AS mae, 1 - mse / nullif(var_pop(y), 0) AS r_squared,
    100 * avg(abs(p - y) / abs(nullif(y, 0))) AS mape,
    CASE WHEN min(least(p, y)) >= 0 THEN sqrt(avg((ln(1 + abs(p)) - ln(1 + abs(y))) ** 2)) END AS rmsle,
    mae <= 480 AS deploy
FROM sliced GROUP BY slice_spec, day_of_week"""
