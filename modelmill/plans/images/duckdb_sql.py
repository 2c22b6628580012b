"""DuckDB statements of what the image queries return, to check them against."""

from modelmill.plans.duckdb_sql import split_fields

_DECODED_IMAGES = r"""
SELECT image_uri, cls, ppm, CASE
    WHEN octet_length(ppm) = 3085 AND ppm[1:13] = 'P6\x0A32 32\x0A255\x0A'::BLOB
    THEN [('0x' || pair)::INTEGER FOR pair IN regexp_extract_all(hex(ppm[14:]), '..')]
END AS pixels
FROM images"""

SAMPLE_AUDIT = f"""
SELECT image_uri,
    CASE WHEN ppm IS NULL THEN 'no_image' WHEN cls IS NULL THEN 'no_class'
        WHEN pixels IS NULL THEN 'bad_image' ELSE 'ok' END AS status,
    cls, octet_length(ppm)::INTEGER AS byte_length,
    list_sum(pixels[1:3072:3])::BIGINT AS red_sum, list_sum(pixels[2:3072:3])::BIGINT AS green_sum,
    list_sum(pixels[3:3072:3])::BIGINT AS blue_sum
FROM (SELECT * REPLACE (CASE WHEN cls IS NOT NULL THEN pixels END AS pixels) FROM ({_DECODED_IMAGES}))"""

_PROBE_LOGITS = ", ".join(
    f"sum((pixel - 128) * ((({cls} + 1) * place + {cls}) % 17 - 8)) / 10000"
    for cls in range(10)
)

PROBE_SCORES = f"""
SELECT image_uri, [{_PROBE_LOGITS}] AS class_logits,
    (list_position(class_logits, list_max(class_logits)) - 1)::INTEGER AS predicted
FROM (
    SELECT image_uri, unnest(pixels) AS pixel, unnest(range(3072)) AS place
    FROM ({_DECODED_IMAGES}) WHERE pixels IS NOT NULL)
GROUP BY image_uri"""

_LOGGED_EXAMPLES = """
SELECT model_name, source_set, cls, logits, list_max(logits) AS top,
    (list_position(logits, top) - 1)::INTEGER AS predicted
FROM (SELECT DISTINCT * FROM prediction_log) JOIN images ON example_key = image_uri
WHERE cls BETWEEN 0 AND 9 AND len(logits) = 10 AND len([z FOR z IN logits IF isfinite(z)]) = 10"""

ACCURACY_AND_CROSS_ENTROPY = f"""
SELECT model_name, source_set, count(*) AS example_count, avg((predicted = cls)::INTEGER) AS accuracy,
    avg(ln(list_sum([exp(z - top) FOR z IN logits])) + top - logits[cls + 1]) AS cross_entropy
FROM ({_LOGGED_EXAMPLES}) GROUP BY model_name, source_set"""

CONFUSION_MATRICES = f"""
WITH examples AS (SELECT * FROM ({_LOGGED_EXAMPLES}) WHERE source_set = 'test'),
classes AS (SELECT DISTINCT model_name, cls AS answer FROM examples)
SELECT model_name, cls AS target, answer AS predicted,
    count(*) FILTER (examples.predicted = answer) AS example_count
FROM examples JOIN classes USING (model_name) GROUP BY model_name, cls, answer"""

IMPORT_REPORT = f"""
WITH listed AS (
    SELECT fields[1] AS image_uri,
        list_sort(list_distinct([nullif(trim(label, ' '), '') FOR label IN flatten(list(fields[2:]))]))
            AS label_names
    FROM (SELECT {split_fields("line_text")} AS fields FROM file_lines WHERE feed = 'manifest')
    WHERE fields[1] <> '' GROUP BY 1)
SELECT image_uri, label_names, octet_length(ppm)::INTEGER AS byte_length,
    CASE WHEN ppm IS NULL THEN 'missing_file'
        ELSE ['unlabeled', 'single_label', 'multi_label'][least(len(label_names), 2) + 1] END AS status
FROM listed LEFT JOIN images USING (image_uri)"""
