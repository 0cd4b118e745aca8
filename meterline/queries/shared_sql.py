"""Common table expressions (CTEs) shared by the SQL queries."""


def timed_ctes(source: str = "meter_readings") -> str:
    """Build the CTEs ``timed`` (readings with a valid timestamp ``t``) and ``usable`` (those with finite values)."""
    return f"""
timed AS (
    SELECT * FROM (SELECT *, TRY_CAST(t_measurement AS DOUBLE) AS t FROM {source}) WHERE t >= 0 AND t < 1e10
),
usable AS (SELECT * FROM timed WHERE isfinite(value))"""


TIMED_CTES = timed_ctes()

# ``slots``: the mean value per series and non-empty slot.
SLOTS_CTES = f"""{TIMED_CTES},
slots AS (
    SELECT device_id, signal_name, 10 * floor(t / 10)::BIGINT AS slot, avg(value) AS value, count(*) AS readings
    FROM usable GROUP BY ALL
)"""

# ``spans``: each non-empty slot with the seconds until the next; ``grid``: every slot, with midpoint gap filling.
GRID_CTES = f"""{SLOTS_CTES},
spans AS (
    SELECT *, lead(slot) OVER w - slot AS span, lead(value) OVER w AS next_value
    FROM slots WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY slot)
),
grid AS (
    SELECT * REPLACE (slot + age AS slot), if(age = 0, value, (value + next_value) / 2) AS filled
    FROM (SELECT *, unnest(range(0, coalesce(span, 10), 10)) AS age FROM spans)
)"""

DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
JSON_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE')"

# ``fields``: the last occurrence of each top-level key in every distinct record whose payload is a JSON object.
PAYLOAD_FIELDS_CTES = f"""
records AS (SELECT *, count(*) AS copies FROM meter_records GROUP BY ALL),
payloads AS (
    SELECT topic, msg_partition, msg_offset, msg_timestamp,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS text
    FROM (SELECT *, try(decode(msg_value)) AS text FROM records)
),
fields AS (
    SELECT topic, msg_partition, msg_offset, msg_timestamp, e.key, e.type, e.value ->> '$' AS content,
           CASE WHEN e.type IN {JSON_NUMBER_TYPES} OR content IN ('NaN', 'Infinity', '-Infinity')
                THEN content END AS number,
           CASE WHEN e.type = 'VARCHAR' AND regexp_full_match(content, {DECIMAL_PATTERN}) THEN content END AS quoted
    FROM payloads, json_each(text) AS e
    QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset, e.key ORDER BY e.id DESC) = 1
)"""


def parsed_ctes(number_expr: str = "number") -> str:
    """Build the CTEs ``parsed`` (distinct records with ``copies`` and payload fields) and ``delivered`` (each copy)."""
    return f"""{PAYLOAD_FIELDS_CTES},
parsed AS (
    SELECT * FROM records LEFT JOIN (
        SELECT topic, msg_partition, msg_offset,
               max({number_expr}) FILTER (key = 't_measurement')::DOUBLE AS t_measurement,
               max({number_expr}) FILTER (key = 't_report')::DOUBLE AS t_report,
               max(content) FILTER (key = 'device_id') AS device_id,
               max(content) FILTER (key = 'signal_name') AS signal_name,
               max({number_expr}) FILTER (key = 'value')::FLOAT AS value,
               count(quoted) FILTER (key IN ('t_measurement', 't_report', 'value')) AS quoted_numbers
        FROM fields GROUP BY ALL
    ) USING (topic, msg_partition, msg_offset)
),
delivered AS (SELECT *, unnest(range(copies)) AS copy FROM parsed)"""


PARSED_CTES = parsed_ctes()
PARSED_AND_TIMED_CTES = f"{PARSED_CTES}, {timed_ctes('parsed')}"


def epoch_text(seconds: str) -> str:
    """Build SQL that formats epoch seconds to seven decimal places, using the double's shortest representation."""
    seconds_str = f"({seconds})::VARCHAR"
    return f"""CASE {seconds_str} WHEN 'nan' THEN 'NaN' WHEN 'inf' THEN 'Infinity' WHEN '-inf' THEN '-Infinity'
        ELSE coalesce(TRY_CAST({seconds_str} AS DECIMAL(38, 7))::VARCHAR, 'null') END"""


FLAT_COLUMNS = f"""{epoch_text("t_measurement")} AS t_measurement, {epoch_text("t_report")} AS t_report,
    device_id, signal_name, value"""


def cleaned(source: str) -> str:
    """Build the CTEs that impute null values and fill gaps.

    ``neighbours`` holds the flat rows in the cleaner's sort order, ``generated_rows`` holds the gap-fill rows, and
    ``cleaned`` is their union.
    """
    return f"""
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY device_id, signal_name ORDER BY micros NULLS FIRST, value NULLS FIRST) AS n
    FROM (SELECT *, TRY_CAST(t_measurement AS DOUBLE) AS seconds,
                 CASE WHEN seconds >= 0 AND seconds < 1e10 THEN floor(seconds * 1e6)::BIGINT END AS micros
          FROM {source})
),
neighbours AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (w ORDER BY n) AS prev_value,
           last_value(value IGNORE NULLS) OVER (w ORDER BY n DESC) AS next_value,
           coalesce(value, (prev_value::DOUBLE + next_value) / 2) AS imputed
    FROM numbered WINDOW w AS (PARTITION BY device_id, signal_name)
),
gaps AS (
    SELECT device_id, signal_name, micros, lead(micros) OVER w AS end_micros,
           (prev_value::DOUBLE + lead(next_value) OVER w) / 2 AS value
    FROM neighbours WINDOW w AS (PARTITION BY device_id, signal_name ORDER BY n)
    QUALIFY end_micros // 1000000 - micros // 1000000 > 10
),
generated_rows AS (SELECT *, unnest(generate_series(micros, end_micros, 10000000)) // 1000000 AS label FROM gaps),
cleaned AS (
    SELECT t_measurement, t_report, device_id, signal_name, imputed AS value FROM neighbours
    UNION ALL
    SELECT label || '.0000000', (label - 10) || '.0000000', device_id, signal_name, value FROM generated_rows
)"""


TEST_OUTPUT = """CASE WHEN present_ok AND range_ok AND order_ok THEN 'All checks passed' ELSE concat_ws('-',
        CASE WHEN NOT present_ok THEN 'Data type or Null value error' END,
        CASE WHEN NOT range_ok THEN 'Range check failed' END,
        CASE WHEN NOT order_ok THEN 'Consistency check failed' END) END"""

SERIES_RULES_SUBQUERY = "SELECT 1 FROM range_rules k WHERE k.device_id = r.device_id AND k.signal_name = r.signal_name"
MATCHES_ANY_RULE = f"EXISTS ({SERIES_RULES_SUBQUERY} AND r.value::DOUBLE BETWEEN k.low AND k.high AND NOT isnan(r.value))"

# ``judged``: the usable readings of series that have a rule, with the range check result in ``good``.
RANGE_CHECKED_CTES = f"{TIMED_CTES}, judged AS (SELECT *, {MATCHES_ANY_RULE} AS good FROM usable r WHERE EXISTS ({SERIES_RULES_SUBQUERY}))"


def checked(source: str) -> str:
    """Build the ``checked`` CTE: each row with its null, ``range_rules`` and consistency checks and overall result."""
    return f"""
checked AS (
    SELECT *, coalesce(present_ok AND range_ok AND order_ok, false) AS all_tests_passed, {TEST_OUTPUT} AS test_output
    FROM (
        SELECT *, TRY_CAST(t_measurement AS DOUBLE) IS NOT NULL AND TRY_CAST(t_report AS DOUBLE) IS NOT NULL
                  AND value IS NOT NULL AS present_ok,
               CASE WHEN value IS NOT NULL THEN {MATCHES_ANY_RULE} END AS range_ok,
               TRY_CAST(t_report AS DOUBLE) < TRY_CAST(t_measurement AS DOUBLE) AS order_ok
        FROM {source} r
    )
)"""


NORMALIZED_NAMES = """[
    trim(regexp_replace(
        translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' || chr(160), 'abcdefghijklmnopqrstuvwxyz '), ' +', ' ', 'g'
    ), ' ') FOR name IN [device_id, signal_name]
]"""

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|)'

# ``json_readings``, ``csv_readings`` and their union ``uploaded``: the parseable rows of the uploaded files.
UPLOADED_CTES = f"""
elements AS (
    SELECT file_id, received_at, unnest(items) AS item, generate_subscripts(items, 1)::INT AS element_no
    FROM (SELECT *, json_extract(CASE WHEN json_valid(file_text) THEN file_text END, '$[*]') AS items
          FROM reading_files WHERE file_format = 'json')
    WHERE list_bool_and([coalesce(json_type(element) = 'OBJECT', false) FOR element IN items])
),
members AS (
    SELECT file_id, element_no, e.key, e.value ->> '$' AS content,
           CASE WHEN e.type IN {JSON_NUMBER_TYPES} OR regexp_full_match(content, {DECIMAL_PATTERN})
                THEN content END AS number
    FROM elements, json_each(item) AS e
    QUALIFY row_number() OVER (PARTITION BY file_id, element_no, e.key ORDER BY e.id DESC) = 1
),
json_readings AS (
    SELECT file_id, received_at, element_no,
           max(number) FILTER (key = 't_measurement')::DOUBLE AS t_measurement,
           max(number) FILTER (key = 't_report')::DOUBLE AS t_report,
           max(content) FILTER (key = 'device_id') AS device_id,
           max(content) FILTER (key = 'signal_name') AS signal_name,
           max(number) FILTER (key = 'value')::FLOAT AS value
    FROM elements LEFT JOIN members USING (file_id, element_no) GROUP BY ALL
),
lines AS (
    SELECT file_id, received_at, parts[1] AS header, unnest(parts) AS line
    FROM (SELECT *, regexp_split_to_array(file_text, '\\r?\\n') AS parts FROM reading_files WHERE file_format = 'csv')
),
csv_readings AS (
    SELECT file_id, received_at, TRY_CAST(cells[1] AS DOUBLE) AS t_measurement,
           TRY_CAST(cells[2] AS DOUBLE) AS t_report, cells[3] AS device_id, cells[4] AS signal_name,
           TRY_CAST(cells[5] AS FLOAT) AS value
    FROM (
        SELECT *, [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
                   FOR cell IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS cells
        FROM lines WHERE line <> header AND regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN},){{5}}')
    )
),
uploaded AS (SELECT * EXCLUDE (element_no) FROM json_readings UNION ALL SELECT * FROM csv_readings)"""
