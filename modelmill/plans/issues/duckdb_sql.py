"""DuckDB reference queries used to validate the results of the issue queries."""

TEXT_PAIRS = """
SELECT issue_id, replace(coalesce(issue_body, ''), chr(0), '') AS inputs,
    replace(coalesce(issue_title, ''), chr(0), '') AS targets
FROM issues"""

FREQUENT_SUBWORDS = rf"""
WITH words AS (
    SELECT unnest(regexp_extract_all(inputs || ' ' || targets, '[^ \t\r\n]+')) AS word
    FROM ({TEXT_PAIRS})),
starts AS (SELECT word, unnest(range(1, length(word) + 1)) AS start FROM words),
pieces AS (
    SELECT substring(word, start, size) AS piece, count(*) AS frequency
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM starts)
    WHERE start + size - 1 <= length(word) GROUP BY piece),
kept AS (
    SELECT * FROM pieces
    QUALIFY length(piece) = 1
        OR row_number() OVER (ORDER BY length(piece) > 1, frequency DESC, piece) <= 8192)
SELECT piece, (row_number() OVER (ORDER BY frequency DESC, piece) - 1)::INTEGER AS piece_id, frequency
FROM kept"""

BASE64_BODIES = """
SELECT issue_id, octet_length(encode(issue_body))::INTEGER AS byte_length,
    '{ "inputs": { "b64": "' || base64(encode(issue_body)) || '" } }' AS instance_json
FROM issues WHERE issue_body IS NOT NULL"""

API_URLS = r"""
SELECT issue_id,
    regexp_replace(trim(issue_url, '"'), '(?s)^.*forge\.example/', 'https://api.forge.example/repos/')
        AS api_url,
    string_split(api_url, '/')[-1] AS last_segment,
    coalesce(contains(issue_url, 'forge.example/'), false) AS rewritten
FROM issues"""
