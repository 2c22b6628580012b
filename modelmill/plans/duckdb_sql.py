"""DuckDB statements of what the queries in this folder return, to check them against.

The helpers at the top restate the CSV, number and JSON rules for the other folders' statements.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from modelmill.plans.feature_files import REQUEST_COLUMNS


def finite(value: str) -> str:
    """The value, or null unless it is finite."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def integer(text: str) -> str:
    """The text as an integer, or null."""
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS BIGINT) END"


def number(text: str) -> str:
    """The text as a finite number, or null."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = finite(f"try_cast({text} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {value} END"


def split_fields(text: str, delimiter: str = ",") -> str:
    """The unquoted fields of the text, or null if its quoting is broken."""
    field = f'[{delimiter}]("(?:[^"]|"")*"|[^"{delimiter}][^{delimiter}]*|)'
    return f"""CASE WHEN regexp_full_match('{delimiter}' || {text}, '(?:{field})+') THEN [
        CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all('{delimiter}' || {text}, '{field}', 1)] END"""


def feed_fields(feed: str, count: int, header: bool = False) -> str:
    """A feed's lines other than headers, with `fields` if they split into `count` of them."""
    return f"""SELECT line_id, file_path, CASE WHEN len(parts) = {count} THEN parts END AS fields
    FROM (SELECT *, {split_fields("line_text")} AS parts FROM file_lines)
    WHERE feed = '{feed}' AND (line_no > 1 OR NOT {header})"""


def feed_records(feed: str, kinds: Mapping[str, str], header: bool = False) -> str:
    """A feed's well-formed records, typed, with null for an empty field."""
    parsers = {
        "long": integer,
        "double": number,
        "string": lambda text: f"nullif({text}, '')",
    }
    texts = {name: f"fields[{position}]" for position, name in enumerate(kinds, 1)}
    values = ", ".join(
        f"{parsers[kind](texts[name])} AS {name}" for name, kind in kinds.items()
    )
    valid = " AND ".join(
        f"({text} = '' OR {name} IS NOT NULL)" for name, text in texts.items()
    )
    return f"""SELECT * EXCLUDE (fields)
    FROM (SELECT *, {values} FROM ({feed_fields(feed, len(kinds), header)})) WHERE {valid}"""


def unpivot_sql(
    table: str, features: Sequence[str], value: str, keep: str = "1 AS one"
) -> str:
    """One row per row and `feature`; `value` is a template in which `{}` is the column."""
    return " UNION ALL ".join(
        f"SELECT {keep}, '{name}' AS feature, {value.replace('{}', name)} AS value FROM {table}"
        for name in features
    )


def divergence_term(first: str, second: str) -> str:
    """What one bin adds to the Jensen-Shannon divergence, given its two shares."""
    return " + ".join(
        f"CASE WHEN {share} > 0 THEN {share} * log2(2 * {share} / ({first} + {second})) / 2 ELSE 0 END"
        for share in (first, second)
    )


VALUE_STATISTICS = """count(*) AS row_count, count(*) - count(value) AS missing_count,
    count(*) FILTER (value = 0) AS zero_count, avg(value) AS mean_value,
    stddev_pop(value) AS stddev_value, min(value) AS min_value, max(value) AS max_value"""

_EXAMPLE_FIELDS = feed_fields("examples", 7)

DECODED_SCALARS = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'field_count'
        WHEN fields[1] = '' THEN 'missing_value'
        WHEN {integer("fields[1]")} IS NULL THEN 'bad_number'
        WHEN fields[2] = '' THEN 'missing_value'
        WHEN fields[2] NOT IN ('True', 'False') THEN 'bad_boolean'
        WHEN fields[3] <> '' AND {number("fields[3]")} IS NULL THEN 'bad_number'
    END AS reject_reason
    FROM ({_EXAMPLE_FIELDS}))
SELECT line_id,
    CASE WHEN reject_reason IS NULL THEN {integer("fields[1]")} END AS example_no,
    CASE WHEN reject_reason IS NULL THEN fields[2] = 'True' END AS active,
    CASE WHEN reject_reason IS NULL THEN coalesce({number("fields[3]")}, 1) END AS weight,
    reject_reason
FROM judged"""

DECODED_LISTS = f"""
WITH items AS (
    SELECT line_id, fields,
        CASE WHEN fields[4] = '' THEN [] ELSE {split_fields("fields[4]", "|")} END AS cells,
        CASE WHEN fields[5] = '' THEN [] ELSE {split_fields("fields[5]", "|")} END AS names
    FROM ({_EXAMPLE_FIELDS})),
judged AS (
    SELECT *, [{number("cell")} FOR cell IN cells] AS numbers, CASE
        WHEN fields IS NULL THEN 'field_count'
        WHEN cells IS NULL OR names IS NULL THEN 'bad_list'
        WHEN list_count(numbers) < len(numbers) THEN 'bad_number'
        WHEN len(cells) <> 6 THEN 'wrong_length'
    END AS reject_reason
    FROM items)
SELECT line_id,
    CASE WHEN reject_reason IS NULL THEN [numbers[1:3], numbers[4:6]] END AS grid,
    CASE WHEN reject_reason IS NULL THEN names END AS tags,
    reject_reason
FROM judged"""

DECODED_SPARSE_PAIRS = f"""
WITH items AS (
    SELECT line_id, fields,
        [{integer("item")} FOR item IN string_split(fields[6], '|') IF fields[6] <> ''] AS slots,
        [{number("item")} FOR item IN string_split(fields[7], '|') IF fields[7] <> ''] AS numbers
    FROM ({_EXAMPLE_FIELDS})),
judged AS (
    SELECT *, CASE
        WHEN fields IS NULL THEN 'field_count'
        WHEN list_count(slots) < len(slots) OR list_count(numbers) < len(numbers) THEN 'bad_number'
        WHEN list_min(slots) < 0 OR list_max(slots) > 999 THEN 'index_range'
        WHEN len(slots) <> len(numbers) THEN 'length_mismatch'
    END AS reject_reason
    FROM items)
SELECT line_id,
    CASE WHEN reject_reason IS NULL THEN slots::INTEGER[] END AS sparse_indices,
    CASE WHEN reject_reason IS NULL THEN numbers END AS sparse_values,
    reject_reason
FROM judged"""


def _json_value_sql(key: str, kind: str) -> str:
    text = f"json_extract_string(instance, '$.{key}')"
    if kind == "double":
        return number(text)
    return f"CASE WHEN json_type(instance, '$.{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN {text} END"


REQUEST_INSTANCES = f"""
WITH objects AS MATERIALIZED (
    SELECT line_id, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS request
    FROM file_lines WHERE feed = 'requests'),
listed AS (
    SELECT line_id, CASE
        WHEN NOT list_contains(json_keys(request), 'instances') THEN [request]
        WHEN json_type(request, '$.instances') = 'ARRAY' THEN json_extract(request, '$.instances[*]')
    END AS instances
    FROM objects WHERE json_type(request) = 'OBJECT'),
numbered AS (
    SELECT line_id, unnest(range(len(instances)))::INTEGER AS instance_no, unnest(instances) AS instance
    FROM listed WHERE len([1 FOR one IN instances IF json_type(one) = 'OBJECT']) = len(instances))
SELECT line_id, instance_no,
    {", ".join(f"{_json_value_sql(key, kind)} AS {key}" for key, kind in REQUEST_COLUMNS.items())}
FROM numbered"""

USER_VECTORS = """
SELECT event_id, user_id, vec_id IS NOT NULL AS found,
    coalesce(embedding[1:10], [0 FOR slot IN range(10)]::FLOAT[]) AS user_vector
FROM events LEFT JOIN embeddings ON vec_id = user_id AND len(embedding) >= 10"""

DISTINCT_MESSAGES = "SELECT DISTINCT ON (message_id) * FROM photo_messages"

MEDIA_STATUSES = f"""
SELECT message_id, CASE
    WHEN coalesce(num_media, 0) <= 0 THEN 'no_media'
    WHEN attachments[1].content_type IN ('image/jpeg', 'image/png', 'image/jpg') THEN 'accepted'
    ELSE 'unsupported'
END AS media_status
FROM ({DISTINCT_MESSAGES})"""


def _csv_quote_sql(text: str, delimiter: str) -> str:
    return f"""CASE WHEN regexp_matches({text}, '["\\r\\n{delimiter}]')
        THEN '"' || replace({text}, '"', '""') || '"' ELSE {text} END"""


ENCODED_LABEL_LINES = f"""
WITH kept AS (
    SELECT *, coalesce([place FOR place IN range(len(label_annotations))
        IF label_annotations[place + 1].description <> ''
        AND isfinite(label_annotations[place + 1].score)], []) AS places
    FROM ({DISTINCT_MESSAGES})),
fields AS (
    SELECT message_id, num_media,
        array_to_string(
            [{_csv_quote_sql("label_annotations[place + 1].description", "|")} FOR place IN places], '|'
        ) AS labels,
        array_to_string(places, '|') AS positions,
        array_to_string([label_annotations[place + 1].score FOR place IN places], '|') AS scores
    FROM kept)
SELECT message_id,
    concat(message_id, ',', num_media, ',', {_csv_quote_sql("labels", ",")}, ',', positions, ',', scores)
        AS csv_line
FROM fields"""


def _face_counts_sql(faces: str) -> str:
    """Per message, emotion and likelihood, the number of matching elements of the list `faces`."""
    return " UNION ALL ".join(
        f"""SELECT message_id, '{emotion}' AS emotion, '{level}' AS likelihood,
            coalesce(len([1 FOR face IN {faces} IF face.{emotion}_likelihood = '{level}']), 0)::INTEGER
                AS face_count
        FROM ({DISTINCT_MESSAGES})"""
        for emotion in ("joy", "anger", "sorrow", "surprise")
        for level in ("VERY_LIKELY", "LIKELY", "POSSIBLE")
    )


FACE_COUNTS = _face_counts_sql("face_annotations")

FILTERED_ANNOTATIONS = f"""
WITH messages AS ({DISTINCT_MESSAGES}),
scored AS (
    SELECT message_id, 'label' AS kind, unnest(range(len(label_annotations))) AS place,
        unnest(label_annotations) AS entry FROM messages
    UNION ALL
    SELECT message_id, 'logo', unnest(range(len(logo_annotations))), unnest(logo_annotations)
    FROM messages)
SELECT message_id, kind,
    row_number() OVER (PARTITION BY message_id, kind ORDER BY entry.score DESC, place)::INTEGER
        AS kept_rank,
    place::INTEGER AS list_position, entry.description AS description, entry.score AS score
FROM scored WHERE entry.description IS NOT NULL AND isfinite(entry.score)
QUALIFY kept_rank <= CASE kind WHEN 'label' THEN 3 ELSE 1 END
UNION ALL
SELECT message_id, 'face', place + 1, place, NULL, NULL
FROM (SELECT message_id, unnest(range(len(face_annotations[1:10])))::INTEGER AS place FROM messages)"""

PHOTO_DESCRIPTIONS = f"""
WITH lines AS (
    SELECT message_id, (kind = 'logo')::INTEGER AS section, kept_rank AS place,
        CASE kind WHEN 'logo' THEN 'Logo score is ' ELSE 'Score is ' END
            || score || ' for ' || description AS line
    FROM ({FILTERED_ANNOTATIONS}) WHERE kind <> 'face'
    UNION ALL
    SELECT message_id, 1 + list_position(['VERY_LIKELY', 'LIKELY', 'POSSIBLE'], likelihood) AS section,
        list_position(['joy', 'anger', 'sorrow', 'surprise'], emotion),
        printf('We found %d people who are %s experiencing %s',
            face_count, ['very likely', 'likely', 'possibly'][section - 1], emotion)
    FROM ({_face_counts_sql("face_annotations[1:10]")}) WHERE face_count > 0)
SELECT message_id, 'Results:' || coalesce(
    string_agg(chr(10) || line, '' ORDER BY section, place), ' No labels found.') AS summary
FROM ({DISTINCT_MESSAGES}) LEFT JOIN lines USING (message_id) GROUP BY message_id"""

LAST_EPOCH_DECISIONS = f"""
SELECT run_id,
    {finite("history.root_mean_squared_error[-1]")} AS last_rmse,
    {finite("history.mae[-1]")} AS last_mae,
    CASE WHEN last_mae <= 480 THEN [] ELSE ['mae'] END
        || CASE WHEN last_rmse <= 2000 THEN [] ELSE ['root_mean_squared_error'] END AS failed_metrics,
    len(failed_metrics) = 0 AS deploy
FROM training_runs"""

EARLY_STOPPING_EPOCHS = f"""
WITH epochs AS (
    SELECT run_id, unnest(range(len(history.val_loss)))::INTEGER AS epoch,
        unnest([{finite("loss")} FOR loss IN history.val_loss]) AS loss
    FROM training_runs),
marked AS (
    SELECT *, coalesce(loss < coalesce(min(loss) OVER (PARTITION BY run_id ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'infinity'), false) AS improves
    FROM epochs),
stalled AS (
    SELECT *, sum((NOT improves)::INTEGER)
        OVER (PARTITION BY run_id ORDER BY epoch ROWS 4 PRECEDING) = 5 AS stops
    FROM marked),
stops AS (
    SELECT run_id, coalesce(min(epoch) FILTER (stops), max(epoch)) AS stop_epoch,
        bool_or(stops) AS stopped_early
    FROM stalled GROUP BY run_id)
SELECT run_id, stop_epoch, stopped_early,
    max(epoch) FILTER (improves) AS best_epoch, min(loss) AS best_val_loss
FROM stops JOIN marked USING (run_id) WHERE epoch <= stop_epoch GROUP BY ALL"""

BEST_TRIALS = """
WITH results AS (
    SELECT *, list_min([error FOR error IN history.val_mae IF isfinite(error)]) AS result
    FROM training_runs),
trials AS (
    SELECT study_id, trial_id, count(*)::INTEGER AS run_count, avg(result) AS val_mae,
        min(run_id) AS run_id
    FROM results WHERE result IS NOT NULL GROUP BY ALL)
SELECT study_id,
    row_number() OVER (PARTITION BY study_id ORDER BY val_mae, trial_id)::INTEGER AS trial_rank,
    trial_id, run_count, val_mae, num_hidden_layers, hidden_size, learning_rate
FROM trials JOIN training_runs USING (study_id, trial_id, run_id) QUALIFY trial_rank <= 2"""
