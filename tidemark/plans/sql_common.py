"""Shared pieces of the reference SQL (DuckDB dialect) that state query results.

Each query module keeps its own statements as ``<QUERY>_SQL`` constants beside
the query; they are independent formulations of the query's definition (string
lists and window functions for parsing, RE2 patterns for typing, interval
arithmetic for time roll-over), run by the tests next to the Spark queries over
the captured tables registered as DuckDB views.  These fragments are the common
table expressions they share.
"""

from __future__ import annotations

JVM_FLOAT = (
    r"^[+-]?(NaN|Infinity|(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|0[xX]([0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[fFdD]?)$"
)

PY_FLOAT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"

QUEUE_MESSAGES = r"""
rec AS (
  SELECT topic || ':' || CAST("partition" AS VARCHAR) || ':' || CAST("offset" AS VARCHAR) AS origin,
         topic, "partition" AS part, "offset" AS off, "timestamp" AS queued_at, decode(value) AS payload
  FROM queue_records
),
tok AS (
  SELECT *, CASE WHEN payload = '' THEN ['']
                 WHEN rtrim(payload, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(payload, ' '), ' ') END AS toks
  FROM rec
),
msg AS (
  SELECT origin, part, off, queued_at, unnest(toks) AS message,
         CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS token_pos
  FROM tok
)
"""

STREAM_RULES = rf"""
msgseg AS (
  SELECT *, list_filter(string_split(message, '|'), lambda s: s <> '') AS segs FROM msg
),
msgs AS (
  SELECT origin, part, off, queued_at, token_pos, message,
         len(list_filter(segs, lambda s: regexp_full_match(s, '=+'))) > 0 AS bad_pair
  FROM msgseg
),
seg AS (
  SELECT origin, token_pos, unnest(segs) AS seg, unnest(generate_series(1, len(segs))) AS si FROM msgseg
),
piece AS (
  SELECT origin, token_pos, si, string_split(regexp_replace(seg, '=+$', ''), '=') AS p FROM seg
),
fld_all AS (
  SELECT origin, token_pos, si, p[1] AS key, CASE WHEN len(p) = 2 THEN p[2] END AS value, len(p) <> 2 AS is_filler,
         row_number() OVER (PARTITION BY origin, token_pos, p[1] ORDER BY si DESC) AS rn
  FROM piece
),
fld AS (
  SELECT f.origin, f.token_pos, f.key, f.value, f.is_filler,
         CASE WHEN f.is_filler THEN 0.0
              WHEN regexp_full_match(regexp_replace(f.value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '{JVM_FLOAT}')
              THEN TRY_CAST(regexp_replace(regexp_replace(f.value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                           '[fFdD]$', '') AS DOUBLE) END AS num
  FROM fld_all f JOIN msgs m ON f.origin = m.origin AND f.token_pos = m.token_pos
  WHERE f.rn = 1 AND NOT m.bad_pair
),
agg AS (
  SELECT origin, token_pos,
    bool_or(key = 'gps_lat') AS has_lat, bool_or(key = 'gps_lon') AS has_lon,
    bool_or(key = 'date') AS has_date, bool_or(key = 'time') AS has_time,
    max(CASE WHEN key = 'gps_lat' THEN num END) AS lat_raw,
    max(CASE WHEN key = 'gps_lon' THEN num END) AS lon_raw,
    max(CASE WHEN key = 'date' THEN CASE WHEN is_filler THEN '0' ELSE value END END) AS date_text,
    max(CASE WHEN key = 'time' THEN CASE WHEN is_filler THEN '0' ELSE value END END) AS time_text,
    max(CASE WHEN key = 'device_id' THEN value END) AS device_id,
    max(CASE WHEN key = 'app' THEN value END) AS app,
    max(CASE WHEN key = 'ver_app' THEN value END) AS ver_app,
    max(CASE WHEN key = 's_d0' THEN num END) AS s_d0,
    max(CASE WHEN key = 's_t0' THEN num END) AS s_t0,
    max(CASE WHEN key = 's_h0' THEN num END) AS s_h0,
    max(CASE WHEN key = 'gps_fix' THEN num END) AS gps_fix,
    bool_or(key = 'gps_fix') AS has_fix,
    max(CASE WHEN key = 'gps_num' THEN num END) AS gps_num
  FROM fld GROUP BY origin, token_pos
),
dt AS (
  SELECT *, date_text || ' ' || time_text AS dtext FROM agg
),
parts AS (
  SELECT *,
    CASE WHEN regexp_matches(dtext, '^[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+') THEN
      make_timestamp(CAST(regexp_extract(dtext, '^([0-9]+)-', 1) AS BIGINT), 1, 1, 0, 0, 0)
      + to_months(CAST(regexp_extract(dtext, '^[0-9]+-([0-9]+)-', 1) AS INTEGER) - 1)
      + to_days(CAST(regexp_extract(dtext, '^[0-9]+-[0-9]+-([0-9]+) ', 1) AS INTEGER) - 1)
      + to_hours(CAST(regexp_extract(dtext, ' ([0-9]+):', 1) AS BIGINT))
      + to_minutes(CAST(regexp_extract(dtext, ' [0-9]+:([0-9]+):', 1) AS BIGINT))
      + to_seconds(CAST(regexp_extract(dtext, ' [0-9]+:[0-9]+:([0-9]+)', 1) AS BIGINT))
    END AS wall
  FROM dt
),
verdict AS (
  SELECT m.origin, m.part, m.off, m.queued_at, m.token_pos, m.message, p.device_id, p.app, p.ver_app,
    p.s_d0, p.s_t0, p.s_h0, p.gps_fix, p.has_fix, p.gps_num, p.wall,
    trunc(p.lat_raw) + (p.lat_raw - trunc(p.lat_raw)) * 100 / 60 AS lat,
    trunc(p.lon_raw) + (p.lon_raw - trunc(p.lon_raw)) * 100 / 60 AS lon,
    CASE WHEN m.bad_pair THEN 'bad_pair'
         WHEN NOT (coalesce(p.has_lat, false) AND coalesce(p.has_lon, false)
                   AND coalesce(p.has_date, false) AND coalesce(p.has_time, false)) THEN 'missing_field'
         WHEN p.lat_raw IS NULL OR p.lon_raw IS NULL THEN 'bad_coordinate'
         WHEN p.wall IS NULL THEN 'bad_datetime' END AS reject_reason
  FROM msgs m LEFT JOIN parts p ON m.origin = p.origin AND m.token_pos = p.token_pos
),
acc AS (
  SELECT *, printf('%.6f', round(lat, 6)) || ',' || printf('%.6f', round(lon, 6)) AS location,
         strftime(wall, '%Y-%m-%dT%H:%M:%S') || '+0000' AS datetime
  FROM verdict WHERE reject_reason IS NULL
),
reads AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY message ORDER BY part, off, token_pos) AS dn FROM acc
  ) WHERE dn = 1
)
"""

BATCH_BASE = rf"""
lines AS (
  SELECT file_path, line_no, line, regexp_extract(file_path, '[^/]*$') AS file_name FROM log_lines
),
named AS (
  SELECT *, CASE WHEN strpos(file_name, '-') > 0 THEN 'analysis-' || string_split(file_name, '-')[2] END AS index_name
  FROM lines
),
lseg AS (
  SELECT file_path, line_no, unnest(s) AS seg, unnest(generate_series(1, len(s))) AS si
  FROM (SELECT file_path, line_no, string_split(line, '|') AS s FROM lines)
),
lfld_all AS (
  SELECT file_path, line_no, string_split(seg, '=')[1] AS key, string_split(seg, '=')[2] AS value,
         row_number() OVER (PARTITION BY file_path, line_no, string_split(seg, '=')[1] ORDER BY si DESC) AS rn
  FROM lseg WHERE strpos(seg, '=') > 0
),
lfld AS (SELECT file_path, line_no, key, value FROM lfld_all WHERE rn = 1),
lfloat AS (
  SELECT *, regexp_replace(value, '^[ \t\n\r\x0b\x0c\x1c-\x1f]+|[ \t\n\r\x0b\x0c\x1c-\x1f]+$', '', 'g') AS t FROM lfld
),
lnum AS (
  SELECT *, CASE WHEN regexp_full_match(t, '{PY_FLOAT}') THEN
      CASE WHEN lower(regexp_replace(t, '^[+-]', '')) = 'nan' THEN CAST('NaN' AS DOUBLE)
           WHEN lower(regexp_replace(t, '^[+-]', '')) IN ('inf', 'infinity') THEN
             CASE WHEN t LIKE '-%' THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END
           ELSE TRY_CAST(t AS DOUBLE) END END AS num
  FROM lfloat
),
lagg AS (
  SELECT file_path, line_no, count(*) AS n_fields,
    bool_or(key LIKE 's\_%' ESCAPE '\' AND num IS NULL) AS bad_sensor,
    bool_or(key = 'gps_lat') AS has_lat, bool_or(key = 'gps_lon') AS has_lon, bool_or(key = 'gps_alt') AS has_alt,
    bool_or(key = 'date') AS has_date, bool_or(key = 'time') AS has_time,
    max(CASE WHEN key = 'gps_lat' THEN num END) AS lat_raw,
    max(CASE WHEN key = 'gps_lon' THEN num END) AS lon_raw,
    max(CASE WHEN key = 'gps_alt' THEN CASE WHEN NOT regexp_matches(value, '[0-9]') THEN 0.0 ELSE num END END) AS alt_raw,
    max(CASE WHEN key = 'gps_fix' AND regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END) AS gps_fix,
    max(CASE WHEN key = 'date' THEN value END) AS date_text,
    max(CASE WHEN key = 'time' THEN value END) AS time_text
  FROM lnum GROUP BY file_path, line_no
),
ldt AS (
  SELECT *, date_text || ' ' || time_text AS dtext FROM lagg
),
lwall AS (
  SELECT *, CASE WHEN regexp_full_match(dtext, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
      AND CAST(regexp_extract(dtext, ' ([0-9]+):', 1) AS INTEGER) <= 23
      AND CAST(regexp_extract(dtext, ' [0-9]+:([0-9]+):', 1) AS INTEGER) <= 59
      AND CAST(regexp_extract(dtext, ':([0-9]+)$', 1) AS INTEGER) <= 59
    THEN TRY_CAST(try_strptime(regexp_extract(dtext, '^[0-9-]+'), '%Y-%m-%d') AS DATE) END AS d
  FROM ldt
),
lverdict AS (
  SELECT n.file_path, n.line_no, n.line, n.index_name, w.lat_raw, w.lon_raw, w.alt_raw, w.gps_fix,
    CASE WHEN w.d IS NOT NULL THEN strftime(w.d, '%Y-%m-%d') || 'T'
      || lpad(regexp_extract(w.dtext, ' ([0-9]+):', 1), 2, '0') || ':'
      || lpad(regexp_extract(w.dtext, ' [0-9]+:([0-9]+):', 1), 2, '0') || ':'
      || lpad(regexp_extract(w.dtext, ':([0-9]+)$', 1), 2, '0') END AS datetime,
    CASE WHEN n.index_name IS NULL THEN 'bad_file_name'
         WHEN coalesce(w.bad_sensor, false) THEN 'bad_sensor'
         WHEN NOT (coalesce(w.has_lat, false) AND coalesce(w.has_lon, false) AND coalesce(w.has_alt, false)
                   AND coalesce(w.has_date, false) AND coalesce(w.has_time, false)) THEN 'missing_field'
         WHEN w.lat_raw IS NULL OR w.lon_raw IS NULL OR w.alt_raw IS NULL THEN 'bad_coordinate'
         WHEN w.gps_fix IS NULL THEN 'bad_fix'
         WHEN w.d IS NULL THEN 'bad_datetime' END AS reject_reason
  FROM named n LEFT JOIN lwall w ON n.file_path = w.file_path AND n.line_no = w.line_no
)
"""

STREAM_BASE = QUEUE_MESSAGES.rstrip() + ",\n" + STREAM_RULES.lstrip("\n")

def with_ctes(base: str, body: str) -> str:
    return "WITH " + base.strip() + "\n" + body.strip() + "\n"

GPS_FIXES = """
fixes AS (
  SELECT device_id, wall, CAST(wall AS DATE) AS day, lat, lon, part, off, token_pos FROM reads
  WHERE device_id IS NOT NULL AND gps_fix = 1 AND isfinite(lat) AND isfinite(lon)
)
"""

PM25_VALUES = """
pm AS (
  SELECT r.device_id, r.origin, r.token_pos, r.wall, f.num AS value FROM reads r
  JOIN fld f ON r.origin = f.origin AND r.token_pos = f.token_pos
  WHERE f.key = 's_d0' AND isfinite(f.num) AND r.device_id IS NOT NULL
)
"""

LINE_MESSAGES = """
msg AS (
  SELECT file_path AS origin, CAST(NULL AS INTEGER) AS part, CAST(NULL AS BIGINT) AS off,
         CAST(NULL AS TIMESTAMPTZ) AS queued_at,
         CASE WHEN strpos(line, ' |') > 1 THEN substr(line, strpos(line, ' ') + 1) ELSE line END AS message,
         CAST(line_no AS INTEGER) AS token_pos
  FROM log_lines
)
"""

ISO_DATE = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}(:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)

CURRENT_TYPED_DOCUMENTS = rf"""
cur AS (
  SELECT index_name, doc_id, arg_max(doc, batch_id) AS doc FROM doc_versions GROUP BY index_name, doc_id
),
decl AS (
  SELECT c.index_name, c.doc_id, c.doc,
    coalesce(bool_or(m.field_name = 'location' AND m.field_type = 'geo_point'), false) AS loc_declared,
    coalesce(bool_or(m.field_name = 'date' AND m.field_type = 'date'), false) AS date_declared,
    coalesce(bool_or(m.field_name = 'datetime' AND m.field_type = 'date'), false) AS datetime_declared
  FROM cur c LEFT JOIN index_mappings m
    ON c.index_name = m.index_pattern
    OR (ends_with(m.index_pattern, '*') AND starts_with(c.index_name, rtrim(m.index_pattern, '*')))
  GROUP BY c.index_name, c.doc_id, c.doc
),
txt AS (
  SELECT *, json_extract_string(doc, '$.location') AS loc_text, json_extract_string(doc, '$.date') AS date_text,
    json_extract_string(doc, '$.datetime') AS datetime_text FROM decl
),
typed AS (
  SELECT *,
    CASE WHEN loc_declared AND regexp_full_match(loc_text, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*,\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
      AND abs(TRY_CAST(trim(split_part(loc_text, ',', 1)) AS DOUBLE)) <= 90
      AND abs(TRY_CAST(trim(split_part(loc_text, ',', 2)) AS DOUBLE)) <= 180
      THEN TRY_CAST(trim(split_part(loc_text, ',', 1)) AS DOUBLE) END AS lat,
    CASE WHEN loc_declared AND regexp_full_match(loc_text, '\s*[+-]?[0-9]+(\.[0-9]+)?\s*,\s*[+-]?[0-9]+(\.[0-9]+)?\s*')
      AND abs(TRY_CAST(trim(split_part(loc_text, ',', 1)) AS DOUBLE)) <= 90
      AND abs(TRY_CAST(trim(split_part(loc_text, ',', 2)) AS DOUBLE)) <= 180
      THEN TRY_CAST(trim(split_part(loc_text, ',', 2)) AS DOUBLE) END AS lon,
    CASE WHEN NOT date_declared THEN NULL
         WHEN regexp_full_match(date_text, '{ISO_DATE}') THEN TRY_CAST(date_text AS TIMESTAMPTZ)
         WHEN regexp_full_match(date_text, '-?[0-9]{{1,18}}') THEN to_timestamp(TRY_CAST(date_text AS BIGINT) / 1000.0) END AS date,
    CASE WHEN NOT datetime_declared THEN NULL
         WHEN regexp_full_match(datetime_text, '{ISO_DATE}') THEN TRY_CAST(datetime_text AS TIMESTAMPTZ)
         WHEN regexp_full_match(datetime_text, '-?[0-9]{{1,18}}') THEN to_timestamp(TRY_CAST(datetime_text AS BIGINT) / 1000.0) END
      AS datetime
  FROM txt
)
"""
