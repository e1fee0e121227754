"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a self-contained query over the tables registered as views
under their own names.  They are written from the definitions, not from the
Spark plans: the watermarks are computed literally (every row against every
listed partition, global windows over all rows), which is only practical at
test sizes.  The tests compare each job with its constant.
"""

from __future__ import annotations

# Distinct access-log records classified as in eventlens.functions.payload.
_LOG_CLASSIFIED = """
rec AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", "timestamp" AS arrival, value
  FROM log_messages WHERE topic = 'access-log'
),
txt AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS t FROM rec
),
typed AS (
  SELECT *,
    CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT' THEN 1 ELSE 0 END AS is_obj
  FROM txt
),
fields AS (
  SELECT *,
    CASE WHEN is_obj = 1 THEN json_type(t, '$.occurTime') END AS tt,
    CASE WHEN is_obj = 1 THEN json_extract_string(t, '$.occurTime') END AS tv,
    CASE WHEN is_obj = 1 AND json_type(t, '$.ip') = 'VARCHAR' THEN json_extract_string(t, '$.ip') END AS ip,
    CASE WHEN is_obj = 1 AND json_type(t, '$.name') = 'VARCHAR' THEN json_extract_string(t, '$.name') END AS name
  FROM typed
),
parsed AS (
  SELECT *,
    CASE
      WHEN tt IN ('BIGINT', 'UBIGINT') THEN try_cast(tv AS BIGINT)
      WHEN tt = 'VARCHAR' AND regexp_full_match(tv, ' *[+-]?[0-9]+ *') THEN try_cast(trim(tv) AS BIGINT)
    END AS occur_ms
  FROM fields
),
classified AS (
  SELECT partition, "offset", arrival, value, ip, name, occur_ms,
    CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'no_payload'
      WHEN is_obj = 0 THEN 'not_json'
      WHEN tt IS NULL OR tt = 'NULL' THEN 'no_time'
      WHEN occur_ms IS NULL THEN 'bad_time'
    END AS reason
  FROM parsed
),
valid AS (
  SELECT partition, "offset", arrival, ip, name, occur_ms FROM classified WHERE reason IS NULL
)"""

# Watermark before each valid row by definition: for every listed partition the
# greatest earlier time in arrival order, the least of these minus the delay.
def _log_watermark(delay_ms: int) -> str:
    return f"""
listed AS (SELECT DISTINCT partition AS lp FROM topic_partitions WHERE topic = 'access-log'),
grid AS (SELECT v.*, l.lp FROM valid v CROSS JOIN listed l),
per_listed AS (
  SELECT partition, "offset",
    max(CASE WHEN partition = lp THEN occur_ms END) OVER (
      PARTITION BY lp ORDER BY arrival, partition, "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
  FROM grid
),
wm AS (
  SELECT partition, "offset", CASE WHEN count(m) = count(*) THEN min(m) - {delay_ms} END AS watermark_ms
  FROM per_listed GROUP BY partition, "offset"
),
final AS (
  SELECT CASE WHEN count(mx) = count(*) AND count(*) > 0 THEN min(mx) - {delay_ms} END AS fw
  FROM (SELECT l.lp, max(v.occur_ms) AS mx FROM listed l LEFT JOIN valid v ON v.partition = l.lp GROUP BY l.lp)
)"""


def _log_flagged(delay_ms: int, lateness_ms: int = 0, size_ms: int = 7_200_000) -> str:
    return f"""
flagged AS (
  SELECT v.*, w.watermark_ms,
    v.occur_ms - (((v.occur_ms % {size_ms}) + {size_ms}) % {size_ms}) AS window_start_ms
  FROM valid v JOIN wm w USING (partition, "offset")
),
marked AS (
  SELECT f.*,
    coalesce(f.window_start_ms + {size_ms - 1 + lateness_ms} <= f.watermark_ms, false) AS is_late,
    coalesce(f.window_start_ms + {size_ms - 1 + lateness_ms} <= (SELECT fw FROM final), false) AS window_closed
  FROM flagged f
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


JSON_LOG_DECODE_SQL = _with(_LOG_CLASSIFIED) + """
SELECT partition, "offset", arrival, ip, name, occur_ms FROM valid"""

JSON_LOG_QUARANTINE_SQL = _with(_LOG_CLASSIFIED) + """
SELECT partition, "offset", arrival, value AS payload, reason FROM classified WHERE reason IS NOT NULL"""

LOG_REJECT_SUMMARY_SQL = _with(_LOG_CLASSIFIED) + """
SELECT partition, reason, count(*) AS records FROM classified WHERE reason IS NOT NULL GROUP BY ALL"""

KEYED_GROUPING_SQL = _with(_LOG_CLASSIFIED) + """
SELECT coalesce(ip, 'null') || '#' || coalesce(name, 'null') AS log_key, count(*) AS rows
FROM valid GROUP BY 1"""

TUMBLING_WINDOW_ASSIGN_SQL = _with(_LOG_CLASSIFIED) + """
SELECT partition, "offset", occur_ms,
  occur_ms - (((occur_ms % 7200000) + 7200000) % 7200000) AS window_start_ms,
  occur_ms - (((occur_ms % 7200000) + 7200000) % 7200000) + 7200000 AS window_end_ms
FROM valid"""

EVENT_TIME_ASSIGN_SQL = _with(_LOG_CLASSIFIED) + """
SELECT partition, "offset", occur_ms, make_timestamp(occur_ms * 1000) AS event_ts FROM valid"""

PARTITION_LOW_WATERMARK_SQL = _with(_LOG_CLASSIFIED) + """,
listed AS (SELECT DISTINCT partition FROM topic_partitions WHERE topic = 'access-log'),
per AS (
  SELECT l.partition, count(v.occur_ms) AS valid_rows, max(v.occur_ms) AS max_occur_ms,
         max(v.occur_ms) - 600000 AS watermark_ms
  FROM listed l LEFT JOIN valid v USING (partition) GROUP BY l.partition
)
SELECT partition, valid_rows, max_occur_ms, watermark_ms,
  CASE WHEN (SELECT count(*) FROM per WHERE watermark_ms IS NULL) > 0 THEN watermark_ms IS NULL
       ELSE watermark_ms = (SELECT min(watermark_ms) FROM per) END AS is_slowest
FROM per"""

PARTITION_OFFSET_PROGRESS_SQL = """
WITH rec AS (
  SELECT DISTINCT topic, partition, "offset", "timestamp" FROM (
    SELECT topic, partition, "offset", "timestamp" FROM log_messages
    UNION ALL SELECT topic, partition, "offset", "timestamp" FROM text_messages)
),
listed AS (SELECT DISTINCT topic, partition FROM topic_partitions)
SELECT l.topic, l.partition, count(r."offset") AS records, min(r."offset") AS min_offset,
  max(r."offset") AS max_offset, max(r."timestamp") AS last_arrival
FROM listed l LEFT JOIN rec r USING (topic, partition) GROUP BY l.topic, l.partition"""

LOG_DEDUP_LANDING_SQL = """
SELECT DISTINCT ON (topic, partition, "offset") * FROM log_messages"""

LOG_WINDOW_ACTIVITY_SQL = _with(_LOG_CLASSIFIED, _log_watermark(600_000), _log_flagged(600_000)) + """
SELECT window_start_ms, window_start_ms + 7200000 AS window_end_ms, ip, name,
  max(occur_ms) AS last_occur_ms, count(*) AS event_count
FROM marked WHERE NOT is_late AND window_closed GROUP BY window_start_ms, ip, name"""

CLOSED_WINDOW_EMIT_SQL = _with(_LOG_CLASSIFIED, _log_watermark(600_000), _log_flagged(600_000)) + """
SELECT window_start_ms, window_start_ms + 7200000 AS window_end_ms, ip, name,
  max(occur_ms) AS last_occur_ms, count(*) AS event_count
FROM marked WHERE window_closed GROUP BY window_start_ms, ip, name"""

LATE_DROP_SQL = _with(_LOG_CLASSIFIED, _log_watermark(600_000), _log_flagged(600_000)) + """
SELECT partition, "offset", ip, name, occur_ms FROM marked WHERE NOT is_late"""

LOG_LATE_ROWS_SQL = _with(_LOG_CLASSIFIED, _log_watermark(600_000), _log_flagged(600_000)) + """
SELECT partition, "offset", arrival, ip, name, occur_ms, window_start_ms, watermark_ms FROM marked WHERE is_late"""

LOG_LATE_SUMMARY_SQL = _with(_LOG_CLASSIFIED, _log_watermark(600_000), _log_flagged(600_000)) + """
SELECT partition, date_trunc('hour', arrival) AS arrival_hour, count(*) AS valid_rows,
  count(*) FILTER (WHERE is_late) AS late_rows,
  max(CASE WHEN is_late THEN watermark_ms - occur_ms END) AS max_lag_ms
FROM marked GROUP BY ALL"""

LOG_WINDOW_ALLOWED_LATENESS_SQL = LOG_WINDOW_ACTIVITY_SQL

LOG_WINDOW_ACTIVITY_MERGE_SQL = LOG_WINDOW_ACTIVITY_SQL

LOG_WINDOW_KEY_COUNT_SQL = _with(_LOG_CLASSIFIED, _log_watermark(0), _log_flagged(0)) + """
SELECT window_start_ms, window_start_ms + 7200000 AS window_end_ms,
  coalesce(ip, 'null') || '#' || coalesce(name, 'null') AS log_key, count(*) AS event_count
FROM marked WHERE NOT is_late AND window_closed GROUP BY ALL"""

LOG_FANOUT_SQL = _with(_LOG_CLASSIFIED, _log_watermark(600_000), _log_flagged(600_000)) + """
SELECT 'decoded' AS branch, count(*) AS rows FROM valid
UNION ALL SELECT 'windows', count(*) FROM (
  SELECT DISTINCT window_start_ms, ip, name FROM marked WHERE NOT is_late AND window_closed)
UNION ALL SELECT 'late', count(*) FROM marked WHERE is_late"""

KAFKA_LOG_INGEST_SQL = _with(_LOG_CLASSIFIED) + """
SELECT partition, "offset", arrival, ip, name, occur_ms, make_timestamp(occur_ms * 1000) AS event_ts FROM valid"""

# --- labelled lines, pairs and loops -----------------------------------------------------------

COLLECTION_PAIR_SUM_SQL = """
SELECT seq, a, b, CAST(a AS BIGINT) + CAST(b AS BIGINT) AS total FROM int_pairs"""

LABELLED_VALUE_PARSE_SQL = """
WITH p AS (SELECT seq, value, trim(string_split(value, ':')[2]) AS piece FROM labelled_lines)
SELECT seq, value AS line,
  CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+') THEN try_cast(piece AS INTEGER) END AS n
FROM p WHERE CASE WHEN regexp_full_match(piece, '[+-]?[0-9]+') THEN try_cast(piece AS INTEGER) END IS NOT NULL"""

ODD_FILTER_SQL = f"SELECT * FROM ({LABELLED_VALUE_PARSE_SQL}) WHERE n % 2 = 1"

SIGN_SPLIT_SQL = """
SELECT seq, value, CASE WHEN value > 0 THEN 'positive' ELSE 'non_positive' END AS branch
FROM loop_values WHERE value IS NOT NULL"""

COUNTDOWN_LOOP_SQL = """
WITH RECURSIVE r(seq, round, value) AS (
  SELECT seq, CAST(1 AS BIGINT), value - 1 FROM loop_values WHERE value IS NOT NULL
  UNION ALL
  SELECT seq, round + 1, value - 1 FROM r WHERE value > 0
)
SELECT seq, round, value, value <= 0 AS is_exit FROM r"""

ITERATE_UNTIL_SQL = """
WITH RECURSIVE r(seq, round, value) AS (
  SELECT seq, CAST(1 AS BIGINT), value - 1 FROM loop_values WHERE value IS NOT NULL
  UNION ALL
  SELECT seq, round + 1, value - 1 FROM r WHERE value > 0
)
SELECT seq, round, value, CASE WHEN value <= 0 THEN 'exit' ELSE 'fed_back' END AS status FROM r"""

BOUNDED_RECIRCULATE_SQL = """
SELECT seq, CAST(r AS BIGINT) AS round, value,
  CASE WHEN value <= 0 THEN 'exit' WHEN r = 3 THEN 'unfinished' ELSE 'fed_back' END AS status
FROM loop_values, range(1, 4) AS t(r)
WHERE value IS NOT NULL AND (value > 0 OR r = 1)"""

# --- text lines and words -----------------------------------------------------------------------

PREFIX_TAG_SQL = """
SELECT seq, 'pjw-' || value AS value FROM text_lines"""

POISON_GUARD_SQL = """
SELECT seq, value FROM text_lines WHERE value IS DISTINCT FROM 'pk'"""


def _tokens(lines_sql: str) -> str:
    return f"""
lines AS ({lines_sql}),
cut AS (
  SELECT seq,
    CASE WHEN value = '' THEN ['']
         WHEN regexp_full_match(value, ',+') THEN CAST([] AS VARCHAR[])
         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS toks
  FROM lines WHERE value IS NOT NULL
),
tokens AS (
  SELECT seq, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM cut
)"""


COMMA_TOKENIZE_SQL = "WITH " + _tokens("SELECT seq, value FROM text_lines") + """
SELECT seq, pos, token FROM tokens"""

RUNNING_WORD_COUNT_SQL = "WITH " + _tokens(
    "SELECT seq, value FROM text_lines WHERE value IS DISTINCT FROM 'pk'"
) + """
SELECT seq, pos, token, row_number() OVER (PARTITION BY token ORDER BY seq, pos) AS running_count FROM tokens"""

WORD_COUNT_TOTALS_SQL = "WITH " + _tokens(
    "SELECT seq, value FROM text_lines WHERE value IS DISTINCT FROM 'pk'"
) + """
SELECT token, count(*) AS total FROM tokens GROUP BY token"""

DOCUMENTS_RUNNING_WORD_COUNT_SQL = "WITH " + _tokens(
    "SELECT CAST(doc_id AS BIGINT) AS seq, text AS value FROM documents WHERE text IS DISTINCT FROM 'pk'"
) + """
SELECT seq, pos, token, row_number() OVER (PARTITION BY token ORDER BY seq, pos) AS running_count FROM tokens"""

# --- keyed readings ------------------------------------------------------------------------------

_KEYED = "SELECT seq, key, value FROM keyed_values WHERE key IS NOT NULL AND value IS NOT NULL"

KEYED_RUNNING_SUM_SQL = f"""
SELECT seq, key, CAST(sum(CAST(value AS BIGINT)) OVER (PARTITION BY key ORDER BY seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_sum
FROM ({_KEYED})"""

_GROUPS = f"""
WITH g AS (
  SELECT *, (row_number() OVER (PARTITION BY key ORDER BY seq) - 1) // 2 AS grp FROM ({_KEYED})
),
agg AS (
  SELECT key, grp, count(*) AS n, CAST(sum(CAST(value AS BIGINT)) AS BIGINT) AS s, max(seq) AS last_seq
  FROM g GROUP BY key, grp
)"""

COUNT_WINDOW_AVERAGE_SQL = _GROUPS + """
SELECT key, last_seq, s / 2.0 AS avg FROM agg WHERE n = 2"""

COUNT_WINDOW_AVERAGE_BUFFERED_SQL = COUNT_WINDOW_AVERAGE_SQL

COUNT_WINDOW_PENDING_SQL = _GROUPS + """
SELECT key, n AS pending_rows, s AS pending_sum FROM agg WHERE n < 2"""

# --- sensor readings ------------------------------------------------------------------------------

_READINGS = """
SELECT seq, 'a' AS id, CAST(1 AS INTEGER) AS count, CAST(trim(value) AS BIGINT) AS occurTime
FROM reading_lines
WHERE regexp_full_match(trim(value), '[+-]?[0-9]+') AND try_cast(trim(value) AS BIGINT) IS NOT NULL"""

EPOCH_TEXT_TO_READING_SQL = _READINGS


def _sensor_flagged(bias_ms: int, delay_ms: int = 0, lateness_ms: int = 0) -> str:
    return f"""
WITH r AS ({_READINGS}),
w AS (
  SELECT *, max(occurTime) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - {delay_ms + bias_ms} AS watermark_ms,
         occurTime - (((occurTime % 2000) + 2000) % 2000) AS window_start_ms
  FROM r
),
f AS (SELECT *, coalesce(window_start_ms + {1999 + lateness_ms} <= watermark_ms, false) AS is_late FROM w)"""


BOUNDED_DELAY_WATERMARK_SQL = _sensor_flagged(1) + """
SELECT seq, occurTime, watermark_ms FROM f"""

LATE_SIDE_OUTPUT_SQL = _sensor_flagged(1) + """
SELECT seq, occurTime, window_start_ms, is_late FROM f"""

SENSOR_LATE_READINGS_SQL = _sensor_flagged(1) + """
SELECT seq, id, count, occurTime FROM f WHERE is_late"""

_LISTING = """
SELECT window_start_ms, window_start_ms + 2000 AS window_end_ms,
  '[a]-' || string_agg(CAST(occurTime AS VARCHAR), '-' ORDER BY seq) AS id,
  CAST(count(*) AS INTEGER) AS count, CAST(0 AS BIGINT) AS occurTime"""

SENSOR_WINDOW_SUMMARY_SQL = _sensor_flagged(1) + _LISTING + """
FROM f WHERE NOT is_late GROUP BY window_start_ms"""

SENSOR_LIST_WINDOW_SUMMARY_SQL = _sensor_flagged(0) + _LISTING + """
FROM f WHERE NOT is_late GROUP BY window_start_ms"""

WINDOW_ELEMENT_LIST_SQL = _sensor_flagged(1) + _LISTING + """
FROM f GROUP BY window_start_ms"""

# --- shared events -------------------------------------------------------------------------------

_EVENTS_AS_LOG = """
SELECT event_id, '10.0.0.' || CAST(user_id % 4 AS VARCHAR) AS ip, event_type AS name,
  epoch_us(ts) // 1000 AS occur_ms FROM events"""

EVENTS_LOG_WINDOW_ACTIVITY_SQL = f"""
WITH l AS ({_EVENTS_AS_LOG})
SELECT occur_ms - (((occur_ms % 7200000) + 7200000) % 7200000) AS window_start_ms,
  occur_ms - (((occur_ms % 7200000) + 7200000) % 7200000) + 7200000 AS window_end_ms,
  ip, name, max(occur_ms) AS last_occur_ms, count(*) AS event_count
FROM l GROUP BY ALL"""

EVENTS_DISORDERED_LATE_ROWS_SQL = f"""
WITH l AS ({_EVENTS_AS_LOG}),
d AS (
  SELECT event_id, occur_ms - CASE WHEN event_id % 7 = 0 THEN (event_id % 181) * 60000 ELSE 0 END AS occur_ms
  FROM l
),
w AS (
  SELECT *, max(occur_ms) OVER (ORDER BY event_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - 600000 AS watermark_ms,
         occur_ms - (((occur_ms % 7200000) + 7200000) % 7200000) AS window_start_ms
  FROM d
)
SELECT event_id, occur_ms, window_start_ms, watermark_ms FROM w
WHERE window_start_ms + 7199999 <= watermark_ms"""

# --- text topic ----------------------------------------------------------------------------------

KAFKA_TEXT_INGEST_SQL = """
WITH rec AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", value FROM text_messages
             WHERE topic = 'notes')
SELECT partition, "offset", CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS value
FROM rec WHERE value IS NULL OR try(decode(value)) IS NOT NULL"""

KAFKA_TEXT_PREFIX_SQL = f"""
SELECT partition, "offset", 'pjw-' || value AS value FROM ({KAFKA_TEXT_INGEST_SQL})"""

# --- streams and sinks ---------------------------------------------------------------------------

BOUNDED_TABLE_REPLAY_SQL = """
SELECT seq, value FROM text_lines"""

LINE_STREAM_INGEST_SQL = """
SELECT value FROM text_lines WHERE value IS NOT NULL"""

FOREACH_SINK_SQL = f"""
SELECT seq, CAST(n AS VARCHAR) AS message FROM ({LABELLED_VALUE_PARSE_SQL})"""

LABELLED_ODD_SINK_SQL = f"""
SELECT seq, CAST(n AS VARCHAR) AS message FROM ({ODD_FILTER_SQL})"""

SENSOR_WINDOW_STREAM_SQL = _sensor_flagged(1) + _LISTING + """
FROM f WHERE NOT is_late
  AND window_start_ms + 1999 <= (SELECT max(occurTime) FROM f) - 1
GROUP BY window_start_ms"""

LOG_SURGE_ALERTS_SQL = f"""
WITH activity AS ({LOG_WINDOW_ACTIVITY_SQL.strip().rstrip(";")}),
active AS (
  SELECT window_start_ms, window_end_ms, ip, CAST(sum(event_count) AS BIGINT) AS event_count
  FROM activity WHERE ip IS NOT NULL GROUP BY ALL
),
placed AS (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY window_start_ms) AS place FROM active)
SELECT a.window_start_ms, a.window_end_ms, a.ip, a.event_count, CAST(sum(b.event_count) AS BIGINT) AS previous_events
FROM placed a JOIN placed b ON a.ip = b.ip AND b.place BETWEEN a.place - 12 AND a.place - 1
WHERE a.place > 12
GROUP BY ALL
HAVING a.event_count * 12 > 3 * sum(b.event_count)
"""

LOG_CLIENT_SESSIONS_SQL = _with(_LOG_CLASSIFIED) + """,
known AS (SELECT ip, name, occur_ms::HUGEINT AS ms FROM valid WHERE ip IS NOT NULL),
steps AS (SELECT *, ms - lag(ms) OVER (PARTITION BY ip ORDER BY ms) AS since FROM known),
numbered AS (
  SELECT *, count(*) FILTER (since IS NULL OR since > 1800000) OVER (PARTITION BY ip ORDER BY ms) AS session FROM steps
)
SELECT ip, min(ms)::BIGINT AS session_start_ms, max(ms)::BIGINT AS session_end_ms,
  count(*) AS event_count, count(DISTINCT name) AS distinct_names
FROM numbered GROUP BY ip, session"""

# The watermark after each row, by definition, and the first row after which it has passed a window.
LOG_WINDOW_AUDIT_SQL = _with(_LOG_CLASSIFIED, _log_watermark(600_000), _log_flagged(600_000)) + """,
reached AS (
  SELECT partition, "offset", arrival,
    max(CASE WHEN partition = lp THEN occur_ms END) OVER (PARTITION BY lp ORDER BY arrival, partition, "offset") AS m
  FROM grid
),
after AS (
  SELECT partition, "offset", arrival, CASE WHEN count(m) = count(*) THEN min(m) - 600000 END AS watermark_ms
  FROM reached GROUP BY ALL
),
counted AS (
  SELECT window_start_ms, count(*) FILTER (NOT is_late) AS on_time_rows, count(*) FILTER (is_late) AS late_rows
  FROM marked WHERE window_closed GROUP BY window_start_ms
)
SELECT window_start_ms, window_start_ms + 7200000 AS window_end_ms, on_time_rows, late_rows,
  arrival AS closed_at, partition AS closed_by, epoch_ms(arrival) - window_start_ms - 7200000 AS delay_ms
FROM counted JOIN after ON watermark_ms >= window_start_ms + 7199999
QUALIFY row_number() OVER (PARTITION BY window_start_ms ORDER BY arrival, partition, "offset") = 1"""

# Only records that arrived from the job's first start on.
LOG_ACTIVITY_LIVE_SQL = LOG_WINDOW_ACTIVITY_SQL.replace(
    "WHERE topic = 'access-log'\n),\ntxt", "WHERE topic = 'access-log' AND \"timestamp\" >= TIMESTAMPTZ '2026-03-09 01:00:00+00'\n),\ntxt"
)

_SESSIONS = LOG_CLIENT_SESSIONS_SQL.replace("\nSELECT ip, min(ms)", ",\nsession AS (SELECT ip, min(ms)") + ")"

# Every window that a session touches, and every moment at which one starts in it or at which the window starts.
LOG_PEAK_CLIENTS_SQL = _SESSIONS + """,
reached AS (
  SELECT DISTINCT unnest(range(session_start_ms - ((session_start_ms % 7200000) + 7200000) % 7200000, session_end_ms + 1, 7200000)) AS s
  FROM session
),
moments AS (
  SELECT s, s AS moment FROM reached UNION
  SELECT s, session_start_ms FROM reached JOIN session ON session_start_ms >= s AND session_start_ms < s + 7200000
),
counted AS (
  SELECT s, moment, count(*) FILTER (session_start_ms <= moment AND session_end_ms >= moment) AS clients
  FROM moments, session GROUP BY s, moment
),
best AS (SELECT s, max(clients) AS peak FROM counted GROUP BY s)
SELECT s AS window_start_ms, s + 7200000 AS window_end_ms, peak AS peak_clients,
  (SELECT min(moment) FROM counted c WHERE c.s = b.s AND c.clients = b.peak) AS peak_at_ms,
  (SELECT count(*) FROM session WHERE session_start_ms >= b.s AND session_start_ms < b.s + 7200000) AS sessions_started
FROM best b"""

LOG_BREAKIN_ALERTS_SQL = _with(_LOG_CLASSIFIED) + """,
tried AS (
  SELECT *, row_number() OVER (PARTITION BY ip ORDER BY occur_ms, partition, "offset") AS n
  FROM valid WHERE ip IS NOT NULL AND name IN ('ssh-fail', 'login')
),
ends AS (
  SELECT *, coalesce(lag(n) OVER (PARTITION BY ip ORDER BY n), 0) AS last_n FROM tried WHERE name = 'login'
)
SELECT e.partition, e."offset", e.ip, e.occur_ms AS login_ms, count(*) AS failures, min(f.occur_ms) AS first_failure_ms
FROM ends e JOIN tried f ON f.ip = e.ip AND f.name = 'ssh-fail' AND f.n > e.last_n AND f.n < e.n
  AND f.occur_ms::HUGEINT >= e.occur_ms::HUGEINT - 7200000
GROUP BY ALL HAVING count(*) >= 3"""

LOG_PAYLOAD_FIELDS_SQL = _with(_LOG_CLASSIFIED) + """,
kinds AS (
  SELECT partition, "offset", arrival, e.key AS field, last(e.type ORDER BY e.id) AS kind
  FROM typed, json_each(CASE WHEN is_obj = 1 THEN t ELSE '{}' END) e GROUP BY ALL
)
SELECT field, CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind = 'BOOLEAN' THEN 'boolean' WHEN kind = 'NULL' THEN 'null'
    WHEN kind = 'OBJECT' THEN 'object' WHEN kind = 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
  count(*) AS records, min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM kinds GROUP BY ALL"""

LOG_WINDOW_CORRECTIONS_SQL = _with(_LOG_CLASSIFIED, _log_watermark(600_000), _log_flagged(600_000)) + """
SELECT window_start_ms, window_start_ms + 7200000 AS window_end_ms, ip, name,
  count(*) FILTER (NOT is_late) AS published_count, count(*) FILTER (is_late) AS late_count,
  count(*) AS corrected_count, max(occur_ms) AS last_occur_ms
FROM marked GROUP BY ALL HAVING count(*) FILTER (is_late) > 0"""
