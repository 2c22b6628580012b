"""DuckDB reference queries used to verify each streaming job's final result."""

from modelmill.plans.bikes.duckdb_sql import PAIR_DIVERGENCES, TRAIN_VALUES
from modelmill.plans.duckdb_sql import MEDIA_STATUSES, PHOTO_DESCRIPTIONS
from modelmill.plans.taxi.duckdb_sql import LOGGED_EXAMPLES

_DISTINCT_EVENTS = """(
    SELECT DISTINCT *, epoch_us(time_created) AS created_micros, epoch_us(updated) AS updated_micros
    FROM storage_events)"""

RUN_REQUESTS = f"""
SELECT event_id, 'store://' || bucket_name || '/' || object_name AS file_uri, metageneration,
    created_micros, updated_micros
FROM {_DISTINCT_EVENTS}"""

CURRENT_FILES = f"""
SELECT bucket_name, object_name, event_id, metageneration, created_micros, updated_micros, file_text,
    count(*) OVER (PARTITION BY bucket_name, object_name) AS event_count
FROM {_DISTINCT_EVENTS}
QUALIFY row_number() OVER (PARTITION BY bucket_name, object_name
    ORDER BY updated DESC, metageneration DESC, event_id DESC) = 1"""

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

TRIGGER_DECISIONS = f"""
WITH cells AS (SELECT * FROM ({TRAIN_VALUES}) WHERE feature = 'duration' AND value IS NOT NULL),
texts AS (
    SELECT event_id, [trim(line, {_WHITESPACE})
        FOR line IN string_split(trim(file_text, {_WHITESPACE}), chr(10))] AS lines
    FROM {_DISTINCT_EVENTS} WHERE bucket_name = 'triggers.example'),
triggers AS (
    SELECT event_id, CASE WHEN len(lines) >= 2 THEN lines[1] END AS data_dir, lines[2] AS baseline,
        CASE WHEN ends_with(baseline, 'stats') THEN baseline[:-6] END AS baseline_dir
    FROM texts),
pairs AS (SELECT DISTINCT data_dir, 'duration' AS feature, baseline_dir FROM triggers)
SELECT event_id, data_dir, baseline, CASE
        WHEN data_dir IS NULL THEN 'invalid'
        WHEN value_count IS NULL THEN 'unknown_data'
        WHEN baseline = 'none' THEN 'no_baseline'
        WHEN divergence IS NULL THEN 'unknown_baseline'
        WHEN divergence >= 0.01 THEN 'drift'
        ELSE 'stable'
    END AS status,
    divergence, status IN ('no_baseline', 'drift') AS retrain
FROM triggers
    LEFT JOIN (SELECT data_dir, count(*) AS value_count FROM cells GROUP BY ALL) USING (data_dir)
    LEFT JOIN ({PAIR_DIVERGENCES}) USING (data_dir, baseline_dir)"""

REPLIES = f"""
SELECT message_id, CASE media_status
    WHEN 'no_media' THEN 'No media attachments found.'
    WHEN 'unsupported' THEN 'We are not able to process this type of attachment.'
    ELSE summary
END AS reply
FROM ({MEDIA_STATUSES}) JOIN ({PHOTO_DESCRIPTIONS}) USING (message_id)"""

DAILY_COMPANY_METRICS = f"""
SELECT model_name, scored_at::DATE AS scored_date, company, count(*) AS example_count,
    sum(label)::BIGINT AS positive_count, avg((predicted = label)::INTEGER) AS accuracy,
    avg(loss) AS log_loss
FROM ({LOGGED_EXAMPLES}) GROUP BY ALL"""
