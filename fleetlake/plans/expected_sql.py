"""DuckDB SQL stating what each job returns, over the landed tables as views.

Each constant is the result of one job of ``fleetlake.plans.jobs`` written
independently as plain SQL (DuckDB dialect, tables registered as views under
their names). The tests run both and compare the rows; the SQL is a
specification, not an execution path of the library.
"""

# Unicode space separators that trimming removes (U+0020, U+00A0, U+1680,
# U+2000-U+200A, U+202F, U+205F, U+3000), as a DuckDB string expression.
SPACES = "||".join(
    f"chr({cp})" for cp in [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000]
)
_WS = r"[ \t\n\x0B\f\r]*"
_DIGITS = r"\d+(_\d+)*"
_DEC = _WS + rf"[+-]?({_DIGITS}(\.({_DIGITS})?)?|\.{_DIGITS})([eE][+-]?{_DIGITS})?" + _WS
_PREFIXED = _WS + r"0([xX][0-9a-fA-F]+(_[0-9a-fA-F]+)*|[bB][01]+(_[01]+)*)" + _WS
_STRIP = f"replace(regexp_replace(gearPosition, '^{_WS}|{_WS}$', '', 'g'), '_', '')"

GEAR = f"""CASE
    WHEN lower(trim(gearPosition, {SPACES})) = 'reverse' THEN -1
    WHEN lower(trim(gearPosition, {SPACES})) = 'neutral' THEN 0
    WHEN regexp_full_match(gearPosition, '{_DEC}') THEN TRY_CAST(TRY_CAST({_STRIP} AS DECIMAL(38,0)) AS INTEGER)
    WHEN regexp_full_match(gearPosition, '{_PREFIXED}') THEN TRY_CAST({_STRIP} AS INTEGER)
END"""

READS_AS_NUMBER = f"(regexp_full_match(gearPosition, '{_DEC}') OR regexp_full_match(gearPosition, '{_PREFIXED}'))"

BRONZE_CTE = """bronze AS (
  SELECT *,
    CAST(DATE '1970-01-01' + CAST(floor("timestamp" / 86400000.0) AS INTEGER) AS DATE) AS "date",
    CAST(floor(((("timestamp" % 86400000) + 86400000) % 86400000) / 3600000.0) AS INTEGER) AS "hour"
  FROM vehicle_messages)"""

SILVER_CTE = f"""{BRONZE_CTE},
silver AS (
  SELECT vin, trim(manufacturer, {SPACES}) AS manufacturer, year, model, latitude, longitude, "timestamp",
    velocity, frontLeftDoorState AS front_left_door_state, wipersState AS wipers_state,
    {GEAR} AS gear_position, driverSeatbeltState AS driver_seatbelt_state, "date", "hour"
  FROM bronze WHERE vin IS NOT NULL AND trim(vin, {SPACES}) <> '')"""

DATE_HOUR = """strftime("date", '%Y-%m-%d') || 'T' || lpad(CAST("hour" AS VARCHAR), 2, '0') || ':00'"""

VALID_POSITION = """(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0))"""

HAVERSINE = """(2 * 6371.0 * asin(sqrt(least(1.0,
  pow(sin((radians(latitude) - radians(prev_lat)) / 2), 2)
  + cos(radians(prev_lat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(prev_lon)) / 2), 2)))))"""

BRONZE_INGEST = f"WITH {BRONZE_CTE} SELECT * FROM bronze"

SILVER_CLEANSE = f"WITH {SILVER_CTE} SELECT * FROM silver"

SILVER_CLEANSE_SCOPED = f"WITH {SILVER_CTE} SELECT * FROM silver WHERE \"date\" = DATE '2026-03-16'"

SILVER_REJECTS = f"""WITH {BRONZE_CTE}
SELECT *, CASE WHEN vin IS NULL THEN 'null_vin' ELSE 'blank_vin' END AS reason
FROM bronze WHERE vin IS NULL OR trim(vin, {SPACES}) = ''"""

DEDUP_SILVER = f"WITH {SILVER_CTE} SELECT DISTINCT * FROM silver"

SILVER_QUALITY_GATE = f"""WITH {SILVER_CTE}, c AS (
  SELECT 'no null or empty vins' AS "check",
         count(*) FILTER (WHERE vin IS NULL OR trim(vin, {SPACES}) = '') AS violations FROM silver
  UNION ALL SELECT 'no trailing spaces in manufacturer',
         count(*) FILTER (WHERE manufacturer <> trim(manufacturer, {SPACES})) FROM silver
  UNION ALL SELECT 'gear_position is integer',
         count(*) FILTER (WHERE gear_position IS NOT NULL AND TRY_CAST(gear_position AS INTEGER) IS NULL) FROM silver)
SELECT "check", violations, violations = 0 AS passed FROM c"""

SILVER_CHECKS_ON_BRONZE = f"""WITH {BRONZE_CTE}, c AS (
  SELECT 'no null or empty vins' AS "check",
         count(*) FILTER (WHERE vin IS NULL OR trim(vin, {SPACES}) = '') AS violations FROM bronze
  UNION ALL SELECT 'no trailing spaces in manufacturer',
         count(*) FILTER (WHERE manufacturer <> trim(manufacturer, {SPACES})) FROM bronze
  UNION ALL SELECT 'gear_position is integer',
         count(*) FILTER (WHERE gearPosition IS NOT NULL AND NOT {READS_AS_NUMBER}) FROM bronze)
SELECT "check", violations, violations = 0 AS passed FROM c"""

_RANKED = f"""ranked AS (
  SELECT vin, "date", "hour", max(velocity) AS top_velocity,
    row_number() OVER (PARTITION BY "date", "hour" ORDER BY max(velocity) DESC NULLS LAST, vin) AS r
  FROM silver {{where}} GROUP BY vin, "date", "hour")"""

TOP_FASTEST = f"""WITH {SILVER_CTE}, {_RANKED.format(where='')}
SELECT vin, {DATE_HOUR} AS date_hour, top_velocity FROM ranked WHERE r <= 10"""

TOP_FASTEST_FOR_DATE = f"""WITH {SILVER_CTE}, {_RANKED.format(where="WHERE \"date\" = DATE '2026-03-16'")}
SELECT vin, {DATE_HOUR} AS date_hour, top_velocity FROM ranked WHERE r <= 10"""

TOP10_HOURS_PER_VEHICLE = f"""WITH {SILVER_CTE}, {_RANKED.format(where='')},
top AS (SELECT vin, {DATE_HOUR} AS date_hour, top_velocity FROM ranked WHERE r <= 10)
SELECT vin, count(*) AS hours, max(top_velocity) AS best_velocity, min(date_hour) AS first_hour,
  max(date_hour) AS last_hour FROM top GROUP BY vin"""

VEHICLE_HOUR_PEAKS = f"""WITH {SILVER_CTE}
SELECT vin, "date", "hour", {DATE_HOUR} AS date_hour, max(velocity) AS peak, count(*) AS messages
FROM silver GROUP BY vin, "date", "hour\""""

TOP_FASTEST_ALL_TIME = f"""WITH {SILVER_CTE}
SELECT CAST(row_number() OVER (ORDER BY max(velocity) DESC, vin) AS INTEGER) AS rank, vin, max(velocity) AS peak
FROM silver WHERE velocity IS NOT NULL GROUP BY vin QUALIFY rank <= 10"""

VELOCITY_THRESHOLD = f"""WITH {SILVER_CTE}
SELECT count(velocity) AS velocities, quantile_cont(velocity, 0.95) * 2 AS threshold FROM silver"""

_OUTLIERS = """t AS (SELECT quantile_cont(velocity, 0.95) * 2 AS th FROM silver),
outliers AS (
  SELECT vin, min(manufacturer) AS manufacturer, min(model) AS model, min(year) AS year,
    'velocity_outlier' AS anomaly_type,
    'max velocity ' || CAST(max(velocity) AS VARCHAR) || ' exceeds p95×2 threshold of '
      || CAST(CAST(round(any_value(th), 1) AS DECIMAL(38,1)) AS VARCHAR) AS detail
  FROM silver, t GROUP BY vin HAVING max(velocity) > any_value(th))"""

_OLD = """old AS (
  SELECT vin, min(manufacturer) AS manufacturer, min(model) AS model, min(year) AS year,
    'implausible_year' AS anomaly_type,
    'year ' || CAST(min(year) AS VARCHAR) || ' predates public internet (1991)' AS detail
  FROM silver GROUP BY vin HAVING min(year) < 1991)"""

VELOCITY_OUTLIERS = f"WITH {SILVER_CTE}, {_OUTLIERS} SELECT * FROM outliers"

IMPLAUSIBLE_YEARS = f"WITH {SILVER_CTE}, {_OLD} SELECT * FROM old"

ANOMALY_REPORT = f"""WITH {SILVER_CTE}, {_OUTLIERS}, {_OLD}
SELECT * FROM outliers UNION ALL SELECT * FROM old"""

_EDGE = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{202F}\x{205F}\x{3000}]"

UNBELTED_DRIVING = f"""WITH {SILVER_CTE}
SELECT vin, count(*) AS messages, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
  max(velocity) AS peak_velocity
FROM silver
WHERE upper(regexp_replace(driver_seatbelt_state, '^{_EDGE}+|{_EDGE}+$', '', 'g')) = 'UNLOCKED' AND velocity > 0
GROUP BY vin"""

HOURLY_FLEET_ACTIVITY = f"""WITH {SILVER_CTE}
SELECT "date", "hour", count(*) AS messages, count(DISTINCT vin) AS vehicles,
  count(*) FILTER (WHERE velocity IS NULL) AS null_velocity, max(velocity) AS peak_velocity,
  avg(velocity) AS mean_velocity
FROM silver GROUP BY "date", "hour\""""

DAILY_VEHICLE_SUMMARY = f"""WITH {SILVER_CTE}
SELECT vin, "date", count(*) AS messages, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
  max(velocity) AS peak_velocity, avg(velocity) AS mean_velocity, count(*) FILTER (WHERE velocity > 0) AS moving
FROM silver WHERE "date" IS NOT NULL GROUP BY vin, "date\""""

MANUFACTURER_VELOCITY_STATS = f"""WITH {SILVER_CTE}
SELECT manufacturer, count(DISTINCT vin) AS vehicles, count(*) AS messages,
  quantile_cont(velocity, 0.5) AS p50, quantile_cont(velocity, 0.95) AS p95
FROM silver GROUP BY manufacturer"""

HOURLY_VELOCITY_PERCENTILES = f"""WITH {SILVER_CTE}
SELECT "date", "hour", count(*) AS velocities, quantile_cont(velocity, 0.5) AS p50,
  quantile_cont(velocity, 0.95) AS p95, quantile_cont(velocity, 0.99) AS p99
FROM silver WHERE "date" IS NOT NULL AND velocity IS NOT NULL GROUP BY "date", "hour\""""

VELOCITY_HISTOGRAM = f"""WITH {SILVER_CTE}
SELECT CAST(floor(velocity / 10.0) * 10 AS BIGINT) AS bucket, count(*) AS messages, count(DISTINCT vin) AS vehicles
FROM silver WHERE velocity IS NOT NULL GROUP BY 1"""

VEHICLE_PROFILE = f"""WITH {SILVER_CTE}
SELECT vin, min(manufacturer) AS manufacturer, min(model) AS model, min(year) AS year,
  count(DISTINCT year) AS distinct_years, max(velocity) AS peak_velocity, count(*) AS messages,
  min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM silver GROUP BY vin"""

LATE_ARRIVALS = f"""WITH {BRONZE_CTE}, l AS (
  SELECT "date", "hour", epoch_ms(received_at) - "timestamp" AS lag FROM bronze WHERE "timestamp" IS NOT NULL)
SELECT "date", "hour", count(*) AS messages, count(*) FILTER (WHERE lag > 3600000) AS late_1h,
  count(*) FILTER (WHERE lag > 86400000) AS late_1d, max(lag) AS max_lag_ms
FROM l GROUP BY "date", "hour\""""

PARTITION_COUNTS = f"""WITH {SILVER_CTE},
b AS (SELECT "date", "hour", count(*) AS bronze_rows FROM bronze GROUP BY ALL),
s AS (SELECT "date", "hour", count(*) AS silver_rows, count(DISTINCT vin) AS vehicles FROM silver GROUP BY ALL)
SELECT b."date", b."hour", bronze_rows, coalesce(silver_rows, 0) AS silver_rows, coalesce(vehicles, 0) AS vehicles
FROM b LEFT JOIN s ON b."date" IS NOT DISTINCT FROM s."date" AND b."hour" IS NOT DISTINCT FROM s."hour\""""

_POSITION_CLASS = """CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'missing'
  WHEN isnan(latitude) OR isnan(longitude) OR latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
    THEN 'invalid'
  WHEN latitude = 0 AND longitude = 0 THEN 'zero' ELSE 'valid' END"""

COORDINATE_QUALITY = f"""WITH {SILVER_CTE}, c AS (SELECT vin, {_POSITION_CLASS} AS cls FROM silver)
SELECT vin, count(*) AS messages, count(*) FILTER (WHERE cls = 'missing') AS missing,
  count(*) FILTER (WHERE cls = 'invalid') AS invalid, count(*) FILTER (WHERE cls = 'zero') AS zero,
  count(*) FILTER (WHERE cls = 'valid') AS valid
FROM c GROUP BY vin"""

GEO_GRID_ACTIVITY = f"""WITH {SILVER_CTE}
SELECT "date", CAST(floor(latitude * 10) AS INTEGER) AS cell_lat, CAST(floor(longitude * 10) AS INTEGER) AS cell_lon,
  count(*) AS messages, count(DISTINCT vin) AS vehicles
FROM silver WHERE "date" IS NOT NULL AND {VALID_POSITION} GROUP BY 1, 2, 3"""

LAST_KNOWN_POSITION = f"""WITH {SILVER_CTE}
SELECT vin, "timestamp", latitude, longitude FROM silver
WHERE "timestamp" IS NOT NULL AND {VALID_POSITION}
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY "timestamp" DESC, latitude DESC, longitude DESC) = 1"""

_MSG_COLS = (
    "vin, manufacturer, year, model, latitude, longitude, \"timestamp\", velocity, frontLeftDoorState, "
    "wipersState, gearPosition, driverSeatbeltState"
)

DUPLICATE_MESSAGES = f"""SELECT vin, "timestamp", velocity, count(*) AS copies, count(DISTINCT fetch_id) AS fetches,
  min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM vehicle_messages GROUP BY {_MSG_COLS} HAVING count(*) > 1"""

CONFLICTING_MESSAGES = f"""WITH v AS (
  SELECT {_MSG_COLS}, count(*) AS n FROM vehicle_messages
  WHERE vin IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL)
SELECT vin, "timestamp", count(*) AS versions, sum(n) AS rows FROM v GROUP BY vin, "timestamp" HAVING count(*) > 1"""

VIN_SPELLING_CONFLICTS = f"""WITH {SILVER_CTE}, v AS (
  SELECT vin, upper(trim(vin, {SPACES})) AS canonical, count(*) AS messages FROM silver GROUP BY vin)
SELECT canonical, vin, messages, count(*) OVER (PARTITION BY canonical) AS spellings FROM v
QUALIFY spellings > 1"""

ATTRIBUTE_CONFLICTS = f"""WITH {SILVER_CTE}
SELECT vin, count(DISTINCT year) AS years, count(DISTINCT manufacturer) AS manufacturers,
  count(DISTINCT model) AS models, min(year) AS min_year, max(year) AS max_year
FROM silver GROUP BY vin
HAVING count(DISTINCT year) > 1 OR count(DISTINCT manufacturer) > 1 OR count(DISTINCT model) > 1"""

GEAR_DECODE_AUDIT = f"""WITH {BRONZE_CTE}
SELECT gearPosition AS raw_gear, any_value({GEAR}) AS gear_position, count(*) AS messages
FROM bronze WHERE vin IS NOT NULL AND trim(vin, {SPACES}) <> '' GROUP BY gearPosition"""

MANUFACTURER_VARIANTS = f"""WITH {BRONZE_CTE}
SELECT manufacturer AS raw_manufacturer, trim(manufacturer, {SPACES}) AS trimmed, count(*) AS messages,
  count(DISTINCT vin) AS vehicles
FROM bronze WHERE vin IS NOT NULL AND trim(vin, {SPACES}) <> '' GROUP BY manufacturer"""

FETCH_AUDIT = """WITH m AS (SELECT fetch_id, count(*) AS n FROM vehicle_messages GROUP BY fetch_id)
SELECT f.fetch_id, run_id, status_code, amount_requested, coalesce(n, 0) AS messages,
  CASE WHEN status_code IS NULL OR status_code <> 200 THEN 'failed'
       WHEN coalesce(n, 0) < amount_requested THEN 'short' ELSE 'complete' END AS outcome
FROM fetch_log f LEFT JOIN m USING (fetch_id)"""

PARTITIONS_TOUCHED = f"""WITH {BRONZE_CTE}
SELECT run_id, "date", "hour", count(*) AS messages,
  count(*) FILTER (WHERE "timestamp" IS NOT NULL
    AND epoch_ms(received_at) > floor("timestamp" / 3600000.0) * 3600000 + 7200000) AS late_messages
FROM bronze JOIN fetch_log USING (fetch_id) GROUP BY run_id, "date", "hour\""""

INGEST_RUN_SUMMARY = f"""WITH {BRONZE_CTE},
p AS (SELECT run_id, "date", "hour", count(*) AS n FROM bronze JOIN fetch_log USING (fetch_id) GROUP BY ALL),
m AS (SELECT run_id, sum(n) AS messages, count(*) AS partitions FROM p GROUP BY run_id),
r AS (SELECT run_id, count(*) AS fetches, count(*) FILTER (WHERE status_code IS NULL OR status_code <> 200) AS failed,
        min(requested_at) AS first_requested_at, max(requested_at) AS last_requested_at FROM fetch_log GROUP BY run_id)
SELECT r.run_id, fetches, failed, coalesce(messages, 0) AS messages, coalesce(partitions, 0) AS partitions,
  first_requested_at, last_requested_at
FROM r LEFT JOIN m USING (run_id)"""

DOOR_STATE_CHANGES = f"""WITH {SILVER_CTE},
t AS (SELECT DISTINCT vin, "timestamp", front_left_door_state AS s FROM silver
      WHERE "timestamp" IS NOT NULL AND front_left_door_state IS NOT NULL),
l AS (SELECT vin, "timestamp", s, lag(s) OVER (PARTITION BY vin ORDER BY "timestamp", s) AS p FROM t)
SELECT vin, "timestamp", p AS previous_state, s AS new_state FROM l WHERE p IS NOT NULL AND p <> s"""

REPORTING_GAPS = f"""WITH {SILVER_CTE},
t AS (SELECT DISTINCT vin, "timestamp" FROM silver WHERE "timestamp" IS NOT NULL),
l AS (SELECT vin, "timestamp", lag("timestamp") OVER (PARTITION BY vin ORDER BY "timestamp") AS p FROM t)
SELECT vin, p AS gap_start, "timestamp" AS gap_end, "timestamp" - p AS gap_ms FROM l WHERE "timestamp" - p > 3600000"""

BURST_SENDERS = f"""WITH {SILVER_CTE},
m AS (SELECT vin, CAST(floor("timestamp" / 60000.0) * 60000 AS BIGINT) AS minute, count(*) AS n
      FROM silver WHERE "timestamp" IS NOT NULL GROUP BY ALL)
SELECT vin, minute AS busiest_minute, n AS messages, sum(n) OVER (PARTITION BY vin) AS total FROM m
QUALIFY row_number() OVER (PARTITION BY vin ORDER BY n DESC, minute) = 1"""

STATE_FORWARD_FILL = f"""WITH {SILVER_CTE},
r AS (SELECT DISTINCT * FROM silver WHERE "timestamp" IS NOT NULL),
s AS (SELECT vin, "timestamp", max(front_left_door_state) AS d, max(CAST(wipers_state AS INTEGER)) AS w
      FROM r GROUP BY vin, "timestamp"),
f AS (SELECT vin, "timestamp",
        last_value(d IGNORE NULLS) OVER (PARTITION BY vin ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS door_asof,
        last_value(w IGNORE NULLS) OVER (PARTITION BY vin ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS w_asof
      FROM s)
SELECT r.vin, r."timestamp", r.velocity, f.door_asof, CAST(f.w_asof AS BOOLEAN) AS wipers_asof
FROM r JOIN f USING (vin, "timestamp")"""

VEHICLE_TRIPS = f"""WITH {SILVER_CTE},
r AS (SELECT DISTINCT * FROM silver WHERE "timestamp" IS NOT NULL),
t AS (SELECT DISTINCT vin, "timestamp" FROM r),
g AS (SELECT vin, "timestamp",
        CASE WHEN lag("timestamp") OVER w IS NULL OR "timestamp" - lag("timestamp") OVER w > 600000 THEN 1 ELSE 0 END AS st
      FROM t WINDOW w AS (PARTITION BY vin ORDER BY "timestamp")),
n AS (SELECT vin, "timestamp", sum(st) OVER (PARTITION BY vin ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS trip_no FROM g),
rt AS (SELECT r.*, n.trip_no FROM r JOIN n USING (vin, "timestamp")),
v AS (SELECT vin, trip_no, latitude, longitude,
        lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon, lag(trip_no) OVER w AS prev_trip
      FROM rt WHERE {VALID_POSITION}
      WINDOW w AS (PARTITION BY vin ORDER BY "timestamp", latitude, longitude)),
d AS (SELECT vin, trip_no, sum({HAVERSINE}) AS km FROM v WHERE prev_trip = trip_no GROUP BY ALL)
SELECT vin, CAST(trip_no AS INTEGER) AS trip_no, min("timestamp") AS start_ts, max("timestamp") AS end_ts,
  count(*) AS messages, max(velocity) AS peak_velocity, coalesce(any_value(d.km), 0.0) AS distance_km
FROM rt LEFT JOIN d USING (vin, trip_no) GROUP BY vin, trip_no"""

VEHICLE_TRIP_LEGS = f"""WITH {SILVER_CTE},
t AS (SELECT DISTINCT vin, "timestamp" FROM silver WHERE "timestamp" IS NOT NULL),
g AS (SELECT *, coalesce(("timestamp" - lag("timestamp") OVER w > 600000), true) AS st
      FROM t WINDOW w AS (PARTITION BY vin ORDER BY "timestamp")),
n AS (SELECT vin, "timestamp", count(*) FILTER (WHERE st) OVER (PARTITION BY vin ORDER BY "timestamp") AS trip_no FROM g),
p AS (SELECT DISTINCT vin, trip_no, "timestamp", latitude, longitude
      FROM silver JOIN n USING (vin, "timestamp") WHERE {VALID_POSITION}),
v AS (SELECT *, row_number() OVER w - 1 AS leg_no, lag("timestamp") OVER w AS start_ts,
        lag(latitude) OVER w AS prev_lat, lag(longitude) OVER w AS prev_lon
      FROM p WINDOW w AS (PARTITION BY vin, trip_no ORDER BY "timestamp", latitude, longitude)),
d AS (SELECT *, {HAVERSINE} AS distance_km FROM v WHERE leg_no > 0)
SELECT vin, CAST(trip_no AS INTEGER) AS trip_no, CAST(leg_no AS INTEGER) AS leg_no, start_ts, "timestamp" AS end_ts,
  distance_km, distance_km / nullif(("timestamp" - start_ts) / 3600000.0, 0) AS speed_kmh,
  "timestamp" = start_ts OR distance_km / nullif(("timestamp" - start_ts) / 3600000.0, 0) > 300 AS jump
FROM d"""

DAILY_DISTANCE = f"""WITH {SILVER_CTE},
r AS (SELECT DISTINCT vin, "timestamp", latitude, longitude, "date" FROM silver
      WHERE "timestamp" IS NOT NULL AND {VALID_POSITION}),
v AS (SELECT vin, "date", "timestamp", latitude, longitude, lag(latitude) OVER w AS prev_lat,
        lag(longitude) OVER w AS prev_lon, lag("timestamp") OVER w AS prev_ts
      FROM r WINDOW w AS (PARTITION BY vin ORDER BY "timestamp", latitude, longitude))
SELECT vin, "date", sum(CASE WHEN prev_ts IS NOT NULL AND "timestamp" - prev_ts <= 600000 THEN {HAVERSINE}
  ELSE 0.0 END) AS distance_km
FROM v GROUP BY vin, "date\""""

STALE_VEHICLES = f"""WITH {SILVER_CTE},
l AS (SELECT vin, max("timestamp") AS last_timestamp FROM silver
      WHERE "timestamp" IS NOT NULL AND "timestamp" <= 1774915200000 GROUP BY vin)
SELECT vin, last_timestamp, CAST(floor((1774915200000 - last_timestamp) / 3600000.0) AS BIGINT) AS hours_silent
FROM l WHERE 1774915200000 - last_timestamp > 86400000"""

RELANDED_RESPONSES = """WITH g AS (
  SELECT response_id, body, count(*) OVER (PARTITION BY body) AS copies,
    first_value(response_id) OVER (PARTITION BY body ORDER BY landed_at, response_id) AS first_response_id
  FROM raw_responses WHERE body IS NOT NULL)
SELECT response_id, first_response_id, copies, response_id = first_response_id AS is_first FROM g WHERE copies > 1"""

RESPONSE_QUARANTINE = """SELECT response_id, source_file, landed_at,
  CASE WHEN body IS NULL THEN 'null_body' WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'not_array' END AS reason
FROM raw_responses
WHERE body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'"""

_JSON_KINDS = {
    "vin": "string",
    "manufacturer": "string",
    "year": "integer",
    "model": "string",
    "latitude": "number",
    "longitude": "number",
    "timestamp": "integer",
    "velocity": "integer",
    "frontLeftDoorState": "string",
    "wipersState": "boolean",
    "gearPosition": "string",
    "driverSeatbeltState": "string",
}
_JSON_TYPES = {
    "string": "('VARCHAR')",
    "integer": "('BIGINT', 'UBIGINT')",
    "number": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "boolean": "('BOOLEAN')",
}
_SQL_TYPES = {"string": "VARCHAR", "integer": "BIGINT", "number": "DOUBLE", "boolean": "BOOLEAN"}

_ELEMENTS = """e AS (
  SELECT response_id, landed_at, CAST(i AS INTEGER) AS position, json_extract(body, '$[' || i || ']') AS el
  FROM (SELECT response_id, landed_at, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i
        FROM raw_responses WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY')),
o AS (SELECT * FROM e WHERE json_type(el) = 'OBJECT')"""

JSON_RESPONSE_INGEST = f"""WITH {_ELEMENTS}
SELECT response_id, position, landed_at, """ + ",\n  ".join(
    f"CASE WHEN json_type(el, '$.\"{n}\"') IN {_JSON_TYPES[k]} "
    f"THEN CAST(json_extract_string(el, '$.\"{n}\"') AS {_SQL_TYPES[k]}) END AS \"{n}\""
    for n, k in _JSON_KINDS.items()
) + "\nFROM o"

SCHEMA_DRIFT_REPORT = (
    f"WITH {_ELEMENTS},\nissues AS (\n"
    + "  SELECT response_id, k AS field, 'unknown' AS issue FROM (SELECT response_id, unnest(json_keys(el)) AS k FROM o)"
    + " WHERE k NOT IN ("
    + ", ".join(f"'{n}'" for n in _JSON_KINDS)
    + ")\n"
    + "".join(
        f"  UNION ALL SELECT response_id, '{n}', CASE WHEN json_type(el, '$.\"{n}\"') IS NULL THEN 'missing' "
        f"ELSE 'wrong_type' END FROM o WHERE json_type(el, '$.\"{n}\"') IS NULL "
        f"OR json_type(el, '$.\"{n}\"') NOT IN {_JSON_TYPES[k][:-1]}, 'NULL')\n"
        for n, k in _JSON_KINDS.items()
    )
    + ")\nSELECT field, issue, count(*) AS messages, count(DISTINCT response_id) AS responses FROM issues GROUP BY ALL"
)

INJECTION_TOKEN_SUSPECTS = f"""WITH {BRONZE_CTE},
v AS (SELECT 'vin' AS column_name, vin AS value FROM bronze UNION ALL SELECT 'manufacturer', manufacturer FROM bronze
      UNION ALL SELECT 'model', model FROM bronze),
t AS (SELECT * FROM (VALUES ('''', 1), (';', 2), ('--', 3), ('/*', 4), ('(', 5)) AS t(token, o)),
c AS (SELECT * FROM (VALUES ('vin'), ('manufacturer'), ('model')) AS c(column_name))
SELECT c.column_name, t.token,
  count(v.value) AS rows, count(DISTINCT v.value) AS distinct_values
FROM c CROSS JOIN t LEFT JOIN v ON v.column_name = c.column_name AND contains(v.value, t.token)
GROUP BY c.column_name, t.token"""

REVIEW_RULE_PRECISION = f"""WITH {SILVER_CTE}, {_OUTLIERS}, {_OLD},
report AS (SELECT * FROM outliers UNION ALL SELECT * FROM old),
k AS (SELECT upper(trim(vin, {SPACES})) AS key, lower(trim(trim(verdict), {SPACES})) AS verdict, reviewed_at, review_id
      FROM anomaly_reviews),
latest AS (SELECT key, verdict FROM k QUALIFY row_number() OVER (PARTITION BY key ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT anomaly_type, count(*) AS flagged,
  count(*) FILTER (WHERE verdict IN ('confirmed', 'dismissed')) AS reviewed,
  count(*) FILTER (WHERE verdict = 'confirmed') AS confirmed,
  CAST(count(*) FILTER (WHERE verdict = 'confirmed') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE verdict IN ('confirmed', 'dismissed')), 0) AS precision
FROM report LEFT JOIN latest ON report.vin = latest.key GROUP BY anomaly_type"""

_EARLIER_REPORT = """old_silver AS (
  SELECT vin, trim(manufacturer, {spaces}) AS manufacturer, model, year, velocity FROM vehicle_messages
  WHERE trim(vin, {spaces}) <> '' AND received_at < TIMESTAMPTZ '2026-03-20 00:00:00+00'),
old_vehicles AS (
  SELECT vin, min(manufacturer) AS manufacturer, min(model) AS model, min(year) AS year, max(velocity) AS peak
  FROM old_silver GROUP BY vin),
old_th AS (SELECT quantile_cont(velocity, 0.95) * 2 AS th FROM old_silver),
earlier AS (
  SELECT vin, manufacturer, model, year, 'velocity_outlier' AS anomaly_type,
    'max velocity ' || CAST(peak AS VARCHAR) || ' exceeds p95×2 threshold of '
      || CAST(CAST(round(th, 1) AS DECIMAL(38,1)) AS VARCHAR) AS detail
  FROM old_vehicles, old_th WHERE peak > th
  UNION ALL
  SELECT vin, manufacturer, model, year, 'implausible_year',
    'year ' || CAST(year AS VARCHAR) || ' predates public internet (1991)'
  FROM old_vehicles WHERE year < 1991)""".format(spaces=SPACES)

ANOMALY_CHANGES = f"""WITH {SILVER_CTE}, {_OUTLIERS}, {_OLD}, {_EARLIER_REPORT},
later AS (SELECT * FROM outliers UNION ALL SELECT * FROM old)
SELECT vin, anomaly_type, 'new' AS change, manufacturer, model, year, detail
FROM later ANTI JOIN earlier USING (vin, anomaly_type)
UNION ALL
SELECT vin, anomaly_type, 'cleared', manufacturer, model, year, detail
FROM earlier ANTI JOIN later USING (vin, anomaly_type)"""

VEHICLE_RISK_SUMMARY = f"""WITH {SILVER_CTE}, {_OUTLIERS}, {_OLD},
texts AS (SELECT vin, unnest([vin, manufacturer, model]) AS value FROM vehicle_messages),
suspects AS (SELECT * FROM texts WHERE value LIKE '%''%' OR value LIKE '%;%' OR value LIKE '%--%' OR value LIKE '%/*%'
             OR value LIKE '%(%'),
hits AS (SELECT vin, count(*) AS n FROM suspects
         WHERE EXISTS (SELECT 1 FROM scan_patterns WHERE enabled AND regexp_matches(suspects.value, pattern)) GROUP BY vin),
clashes AS (SELECT vin, count(*) AS n FROM ({CONFLICTING_MESSAGES}) GROUP BY vin),
reviews AS (SELECT upper(trim(vin, {SPACES})) AS vin, lower(trim(verdict, {SPACES})) AS verdict, reviewed_at
            FROM anomaly_reviews
            QUALIFY row_number() OVER (PARTITION BY upper(trim(vin, {SPACES})) ORDER BY reviewed_at DESC, review_id DESC) = 1)
SELECT v.vin, last_reported_timestamp, v.vin IN (SELECT vin FROM outliers) AS velocity_outlier,
  v.vin IN (SELECT vin FROM old) AS implausible_year, coalesce(hits.n, 0) AS injection_hits,
  coalesce(clashes.n, 0) AS conflicts, verdict, reviewed_at
FROM (SELECT vin, max("timestamp") AS last_reported_timestamp FROM silver GROUP BY vin) v
LEFT JOIN hits ON hits.vin = v.vin LEFT JOIN clashes ON clashes.vin = v.vin LEFT JOIN reviews ON reviews.vin = v.vin"""

VEHICLE_ERASURE = f"""WITH {BRONZE_CTE}
SELECT * FROM bronze WHERE coalesce(upper(trim(vin, {SPACES})), '') <> 'ZZ1TB7K40RX000001'"""

REPLY_LAKE_REFRESH = f"""WITH vehicle_messages AS (
  SELECT * FROM ({JSON_RESPONSE_INGEST}) WHERE response_id IN (
    SELECT response_id FROM raw_responses
    QUALIFY row_number() OVER (PARTITION BY body ORDER BY landed_at, response_id) = 1)),
{SILVER_CTE}
SELECT * FROM silver"""

# Job name -> SQL stating its result.
EXPECTED_SQL = {
    "bronze_ingest": BRONZE_INGEST,
    "silver_cleanse": SILVER_CLEANSE,
    "silver_cleanse_scoped": SILVER_CLEANSE_SCOPED,
    "silver_rejects": SILVER_REJECTS,
    "dedup_silver": DEDUP_SILVER,
    "vehicle_erasure": VEHICLE_ERASURE,
    "reply_lake_refresh": REPLY_LAKE_REFRESH,
    "silver_quality_gate": SILVER_QUALITY_GATE,
    "silver_checks_on_bronze": SILVER_CHECKS_ON_BRONZE,
    "top_fastest_for_date": TOP_FASTEST_FOR_DATE,
    "top10_hours_per_vehicle": TOP10_HOURS_PER_VEHICLE,
    "vehicle_hour_peaks": VEHICLE_HOUR_PEAKS,
    "top_fastest_all_time": TOP_FASTEST_ALL_TIME,
    "velocity_threshold": VELOCITY_THRESHOLD,
    "velocity_outliers": VELOCITY_OUTLIERS,
    "implausible_years": IMPLAUSIBLE_YEARS,
    "anomaly_report": ANOMALY_REPORT,
    "anomaly_changes": ANOMALY_CHANGES,
    "vehicle_risk_summary": VEHICLE_RISK_SUMMARY,
    "unbelted_driving": UNBELTED_DRIVING,
    "hourly_fleet_activity": HOURLY_FLEET_ACTIVITY,
    "daily_vehicle_summary": DAILY_VEHICLE_SUMMARY,
    "manufacturer_velocity_stats": MANUFACTURER_VELOCITY_STATS,
    "hourly_velocity_percentiles": HOURLY_VELOCITY_PERCENTILES,
    "velocity_histogram": VELOCITY_HISTOGRAM,
    "vehicle_profile": VEHICLE_PROFILE,
    "late_arrivals": LATE_ARRIVALS,
    "partition_counts": PARTITION_COUNTS,
    "coordinate_quality": COORDINATE_QUALITY,
    "geo_grid_activity": GEO_GRID_ACTIVITY,
    "last_known_position": LAST_KNOWN_POSITION,
    "duplicate_messages": DUPLICATE_MESSAGES,
    "conflicting_messages": CONFLICTING_MESSAGES,
    "vin_spelling_conflicts": VIN_SPELLING_CONFLICTS,
    "attribute_conflicts": ATTRIBUTE_CONFLICTS,
    "gear_decode_audit": GEAR_DECODE_AUDIT,
    "manufacturer_variants": MANUFACTURER_VARIANTS,
    "fetch_audit": FETCH_AUDIT,
    "partitions_touched": PARTITIONS_TOUCHED,
    "ingest_run_summary": INGEST_RUN_SUMMARY,
    "door_state_changes": DOOR_STATE_CHANGES,
    "reporting_gaps": REPORTING_GAPS,
    "burst_senders": BURST_SENDERS,
    "state_forward_fill": STATE_FORWARD_FILL,
    "vehicle_trips": VEHICLE_TRIPS,
    "vehicle_trip_legs": VEHICLE_TRIP_LEGS,
    "daily_distance": DAILY_DISTANCE,
    "stale_vehicles": STALE_VEHICLES,
    "relanded_responses": RELANDED_RESPONSES,
    "response_quarantine": RESPONSE_QUARANTINE,
    "json_response_ingest": JSON_RESPONSE_INGEST,
    "schema_drift_report": SCHEMA_DRIFT_REPORT,
    "injection_token_suspects": INJECTION_TOKEN_SUSPECTS,
    "review_rule_precision": REVIEW_RULE_PRECISION,
}

_MERGED_PATTERNS = """p AS (SELECT string_agg('(?:' || pattern || ')', '|' ORDER BY pattern_id) AS rx
      FROM scan_patterns WHERE enabled)"""


def _injection(token_filter: bool, where: str = "") -> str:
    tokens = (
        "(contains(v, '''') OR contains(v, ';') OR contains(v, '--') OR contains(v, '/*') OR contains(v, '(')) AND "
        if token_filter
        else ""
    )
    branches = "\n  UNION ALL ".join(
        f"SELECT bronze.*, '{c}' AS violating_column FROM bronze, p "
        f"WHERE {c} IS NOT NULL AND {tokens.replace('v,', c + ',')}regexp_matches({c}, p.rx) {where}"
        for c in ("vin", "manufacturer", "model")
    )
    return f"WITH {BRONZE_CTE}, {_MERGED_PATTERNS}\n{branches}"


INJECTION_SCAN = _injection(True)
INJECTION_SCAN_SCOPED = _injection(True, "AND \"date\" = DATE '2026-03-16' AND \"hour\" = 17")
INJECTION_SCAN_REGEX_ONLY = _injection(False)

INJECTION_PATTERN_HITS = f"""WITH {BRONZE_CTE},
v AS (SELECT 'vin' AS column_name, vin AS value FROM bronze UNION ALL SELECT 'manufacturer', manufacturer FROM bronze
      UNION ALL SELECT 'model', model FROM bronze),
c AS (SELECT * FROM (VALUES ('vin'), ('manufacturer'), ('model')) AS c(column_name))
SELECT s.pattern_id, c.column_name, s.enabled, count(v.value) AS rows, count(DISTINCT v.value) AS distinct_values
FROM scan_patterns s CROSS JOIN c
LEFT JOIN v ON v.column_name = c.column_name AND v.value IS NOT NULL AND regexp_matches(v.value, s.pattern)
GROUP BY s.pattern_id, c.column_name, s.enabled"""

EXPECTED_SQL.update(
    {
        "injection_scan": INJECTION_SCAN,
        "injection_scan_scoped": INJECTION_SCAN_SCOPED,
        "injection_scan_regex_only": INJECTION_SCAN_REGEX_ONLY,
        "scan_report_round_trip": INJECTION_SCAN,
        "injection_pattern_hits": INJECTION_PATTERN_HITS,
    }
)

VIN_LAST_STATE = f"""WITH {SILVER_CTE},
s AS (SELECT vin, max("timestamp") AS last_reported_timestamp FROM silver GROUP BY vin),
d AS (SELECT vin, front_left_door_state AS v FROM silver WHERE front_left_door_state IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY vin ORDER BY "timestamp" DESC NULLS FIRST, front_left_door_state DESC) = 1),
w AS (SELECT vin, wipers_state AS v FROM silver WHERE wipers_state IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY vin ORDER BY "timestamp" DESC NULLS FIRST, wipers_state DESC) = 1)
SELECT s.vin, last_reported_timestamp, d.v AS front_left_door_state, w.v AS wipers_state
FROM s LEFT JOIN d USING (vin) LEFT JOIN w USING (vin)"""

EXPECTED_SQL.update(
    {
        "vin_last_state_upsert": VIN_LAST_STATE,
        "incremental_silver_refresh": SILVER_CLEANSE,
    }
)

SPEED_JUMPS = f"""WITH {SILVER_CTE},
r AS (SELECT DISTINCT vin, "timestamp", velocity FROM silver WHERE "timestamp" IS NOT NULL AND velocity IS NOT NULL),
l AS (SELECT vin, "timestamp", velocity, lag("timestamp") OVER w AS pt, lag(velocity) OVER w AS pv
      FROM r WINDOW w AS (PARTITION BY vin ORDER BY "timestamp", velocity)),
p AS (SELECT vin, "timestamp", pt IS NOT NULL AND "timestamp" - pt > 0 AND "timestamp" - pt <= 600000 AS pair,
        CASE WHEN pt IS NOT NULL AND "timestamp" - pt > 0 AND "timestamp" - pt <= 600000
             THEN abs(velocity - pv) / (("timestamp" - pt) / 1000.0) END AS rate FROM l)
SELECT vin, count(*) FILTER (WHERE pair) AS pairs, count(*) FILTER (WHERE rate > 30.0) AS jumps,
  max(rate) AS max_rate, min(CASE WHEN rate > 30.0 THEN "timestamp" END) AS first_jump
FROM p GROUP BY vin HAVING count(*) FILTER (WHERE rate > 30.0) > 0"""

EXPECTED_SQL["speed_jumps"] = SPEED_JUMPS

_TRIMMED = f"upper(trim({{}}, {SPACES} || chr(9)))"

VEHICLE_ATTRIBUTE_HISTORY = f"""WITH {SILVER_CTE},
r AS (SELECT {_TRIMMED.format("vin")} AS vin, "timestamp" AS ts, count(*) AS n, max(year) AS year,
        max({_TRIMMED.format("manufacturer")}) AS manufacturer, max({_TRIMMED.format("model")}) AS model
      FROM silver WHERE "timestamp" IS NOT NULL GROUP BY ALL),
f AS (SELECT vin, ts, n, last_value(manufacturer IGNORE NULLS) OVER w AS manufacturer,
        last_value(model IGNORE NULLS) OVER w AS model, last_value(year IGNORE NULLS) OVER w AS year
      FROM r WINDOW w AS (PARTITION BY vin ORDER BY ts)),
c AS (SELECT *, lag(ts) OVER w IS NULL OR manufacturer IS DISTINCT FROM lag(manufacturer) OVER w
        OR model IS DISTINCT FROM lag(model) OVER w OR year IS DISTINCT FROM lag(year) OVER w AS changed
      FROM f WINDOW w AS (PARTITION BY vin ORDER BY ts)),
v AS (SELECT *, sum(CAST(changed AS INTEGER)) OVER (PARTITION BY vin ORDER BY ts) AS version FROM c)
SELECT vin, min(ts) AS valid_from, lead(min(ts)) OVER (PARTITION BY vin ORDER BY min(ts)) AS valid_to,
  any_value(manufacturer) AS manufacturer, any_value(model) AS model, any_value(year) AS year, sum(n) AS messages
FROM v GROUP BY vin, version"""

FLEET_TURNOVER = f"""WITH {BRONZE_CTE},
d AS (SELECT DISTINCT upper(trim(vin, {SPACES})) AS vin, "date" FROM bronze
      WHERE vin IS NOT NULL AND trim(vin, {SPACES}) <> ''
        AND epoch_us(received_at) - "timestamp"::HUGEINT * 1000 BETWEEN 0 AND 2592000000000),
n AS (SELECT *, lag("date") OVER w AS last, lead("date") OVER w AS next FROM d WINDOW w AS (PARTITION BY vin ORDER BY "date"))
SELECT "date", count(*) AS active, count(*) FILTER (WHERE last IS NULL) AS new,
  count(*) FILTER (WHERE last < "date" - 1) AS returning, count(*) FILTER (WHERE next IS NULL) AS lost
FROM n GROUP BY n."date" """

SPEED_DRIFT = f"""WITH {SILVER_CTE},
p AS (SELECT vin, "date", max(velocity) AS v FROM silver WHERE "date" IS NOT NULL AND velocity IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT "date" FROM p),
x AS (SELECT DISTINCT v FROM p),
s AS (SELECT d."date", x.v,
        (SELECT count(*) FROM p WHERE p."date" = d."date") AS n,
        (SELECT count(*) FROM p WHERE p."date" BETWEEN d."date" - 7 AND d."date" - 1) AS m,
        (SELECT count(*) FROM p WHERE p."date" = d."date" AND p.v <= x.v) AS own,
        (SELECT count(*) FROM p WHERE p."date" BETWEEN d."date" - 7 AND d."date" - 1 AND p.v <= x.v) AS earlier
      FROM d CROSS JOIN x),
k AS (SELECT "date", n AS vehicles, m AS vehicles_before, max(abs(own / n - earlier / m)) AS distance
      FROM s WHERE n > 0 AND m > 0 GROUP BY ALL)
SELECT *, 0.1 + 1.949 * sqrt((vehicles + vehicles_before) / (vehicles * vehicles_before)) AS "limit",
  distance <= 0.1 + 1.949 * sqrt((vehicles + vehicles_before) / (vehicles * vehicles_before)) AS passed FROM k"""

EXPECTED_SQL.update({"vehicle_attribute_history": VEHICLE_ATTRIBUTE_HISTORY, "fleet_turnover": FLEET_TURNOVER})
