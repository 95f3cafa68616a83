"""DuckDB statements of what the deterministic jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names (``position_messages``, ``api_snapshots``,
``dashboard_refreshes``).  The tests run them and compare with the Spark jobs.
Rounding goes through DECIMAL so that halves round away from zero the way
Spark rounds doubles.
"""

# Payload members decoded with their JSON types checked: a member of the wrong
# type is null on its own, a payload that is not an object gives all nulls.
_PARSED_CTE = """
WITH raw AS (
  SELECT topic_partition, topic_offset, broker_time, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(decode(payload))
                   AND json_type(decode(payload)) = 'OBJECT'
              THEN decode(payload) END AS j
  FROM position_messages
), parsed AS (
  SELECT topic_partition, topic_offset, broker_time, payload, j,
    CASE WHEN json_type(j, '$.icao24') = 'VARCHAR' THEN json_extract_string(j, '$.icao24') END AS icao24,
    CASE WHEN json_type(j, '$.callsign') = 'VARCHAR' THEN json_extract_string(j, '$.callsign') END AS callsign,
    CASE WHEN json_type(j, '$.origin_country') = 'VARCHAR' THEN json_extract_string(j, '$.origin_country') END AS origin_country,
    CASE WHEN json_type(j, '$.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.longitude') AS DOUBLE) END AS longitude,
    CASE WHEN json_type(j, '$.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.latitude') AS DOUBLE) END AS latitude,
    CASE WHEN json_type(j, '$.baro_altitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.baro_altitude') AS DOUBLE) END AS baro_altitude,
    CASE WHEN json_type(j, '$.velocity') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.velocity') AS DOUBLE) END AS velocity,
    CASE WHEN json_type(j, '$.vertical_rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.vertical_rate') AS DOUBLE) END AS vertical_rate,
    CASE WHEN json_type(j, '$.heading') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.heading') AS DOUBLE) END AS heading,
    CASE WHEN json_type(j, '$.on_ground') = 'BOOLEAN' THEN CAST(json_extract(j, '$.on_ground') AS BOOLEAN) END AS on_ground,
    CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.timestamp') AS BIGINT) END AS "timestamp"
  FROM raw
)"""

# Cleaning: required fields present, altitude > 0 OR speed >= 0, spaces
# trimmed, processing time = end of the 10-second broker batch.
_CLEANED_CTE = _PARSED_CTE + """, cleaned AS (
  SELECT topic_partition, topic_offset, icao24,
         trim(callsign, ' ') AS callsign, trim(origin_country, ' ') AS origin_country,
         longitude, latitude, baro_altitude, velocity, vertical_rate, heading, on_ground, "timestamp",
         to_timestamp((CAST(floor(epoch(broker_time) / 10) AS BIGINT) + 1) * 10) AS processing_time
  FROM parsed
  WHERE icao24 IS NOT NULL AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
    AND coalesce(baro_altitude > 0 OR (velocity >= 0 AND NOT isnan(velocity)), false)
), filled AS (
  SELECT *,
    CASE WHEN isnan(coalesce(velocity, 'nan'::DOUBLE)) THEN 0.0 ELSE velocity END AS f_velocity,
    CASE WHEN isnan(coalesce(vertical_rate, 'nan'::DOUBLE)) THEN 0.0 ELSE vertical_rate END AS f_vertical_rate,
    CASE WHEN isnan(coalesce(heading, 'nan'::DOUBLE)) THEN 0.0 ELSE heading END AS f_heading
  FROM cleaned
)"""

PARSE_MESSAGES_SQL = _PARSED_CTE + """
SELECT topic_partition, topic_offset, icao24, callsign, origin_country, longitude, latitude,
       baro_altitude, velocity, vertical_rate, heading, on_ground, "timestamp"
FROM parsed"""

CLEAN_STATES_SQL = _CLEANED_CTE + """
SELECT topic_partition, topic_offset, icao24, callsign, origin_country, longitude, latitude,
       baro_altitude, velocity, vertical_rate, heading, on_ground, "timestamp", processing_time
FROM cleaned"""

COUNTRY_STATS_SQL = _CLEANED_CTE + """
SELECT origin_country, count(icao24) AS active_flights,
       round(CAST(avg(velocity) AS DECIMAL(28, 10)), 2)::DOUBLE AS avg_velocity,
       round(CAST(avg(baro_altitude) AS DECIMAL(28, 10)), 2)::DOUBLE AS avg_altitude
FROM cleaned GROUP BY origin_country"""

RANK_COUNTRIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY active_flights DESC, origin_country COLLATE "binary" ASC NULLS LAST) AS INTEGER)
         AS rank_position, origin_country, active_flights, avg_velocity, avg_altitude
FROM (""" + COUNTRY_STATS_SQL + """) s"""

WINDOW_STATS_SQL = _CLEANED_CTE + """
SELECT to_timestamp("timestamp" - ("timestamp" % 120 + 120) % 120) AS window_start,
       to_timestamp("timestamp" - ("timestamp" % 120 + 120) % 120 + 120) AS window_end,
       count(icao24) AS flight_count,
       round(CAST(avg(vertical_rate) AS DECIMAL(28, 10)), 2)::DOUBLE AS avg_vertical_rate
FROM cleaned WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2"""

IMPUTE_FEATURES_SQL = _CLEANED_CTE + """
SELECT topic_partition, topic_offset, baro_altitude, f_velocity AS velocity,
       f_vertical_rate AS vertical_rate, f_heading AS heading, longitude, latitude, on_ground
FROM filled"""

_RULES = """
  (f_vertical_rate < -15) AS descent,
  (baro_altitude < 500 AND coalesce(on_ground = false, false)) AS low,
  (f_velocity > 400) AS fast"""

RULE_FLAGS_SQL = _CLEANED_CTE + """
SELECT topic_partition, topic_offset, (descent OR low OR fast) AS rule_based_anomaly
FROM (SELECT topic_partition, topic_offset, """ + _RULES + """ FROM filled) r"""

RULE_HITS_BY_COUNTRY_SQL = _CLEANED_CTE + """
SELECT origin_country, count(*) AS observations,
       count(*) FILTER (WHERE descent) AS descent_hits,
       count(*) FILTER (WHERE low) AS low_hits,
       count(*) FILTER (WHERE fast) AS fast_hits,
       count(*) FILTER (WHERE descent OR low OR fast) AS rule_hits
FROM (SELECT origin_country, """ + _RULES + """ FROM filled) r
GROUP BY origin_country"""

# Snapshot states: list elements read as text and converted leniently, like
# Spark's try_cast; the callsign stripped of white space, blank as null.
_DECODED_CTE = """
WITH snaps AS (
  SELECT snapshot_id, fetched_at, http_status,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
                   AND json_type(payload, '$.states') = 'ARRAY'
              THEN CAST(json_extract(payload, '$.states') AS JSON[]) END AS states
  FROM api_snapshots
), elems AS (
  SELECT snapshot_id, fetched_at, http_status, CAST(r.i AS INTEGER) AS state_index, states[r.i + 1] AS s
  FROM snaps, range(coalesce(len(states), 0)) AS r(i)
), decoded AS (
  SELECT snapshot_id, state_index, fetched_at, http_status,
    json_extract_string(s, '$[0]') AS icao24,
    nullif(regexp_replace(json_extract_string(s, '$[1]'), '^\\s+|\\s+$', '', 'g'), '') AS callsign,
    json_extract_string(s, '$[2]') AS origin_country,
    TRY_CAST(json_extract_string(s, '$[5]') AS DOUBLE) AS longitude,
    TRY_CAST(json_extract_string(s, '$[6]') AS DOUBLE) AS latitude,
    TRY_CAST(json_extract_string(s, '$[7]') AS DOUBLE) AS baro_altitude,
    TRY_CAST(json_extract_string(s, '$[9]') AS DOUBLE) AS velocity,
    TRY_CAST(json_extract_string(s, '$[11]') AS DOUBLE) AS vertical_rate,
    TRY_CAST(json_extract_string(s, '$[10]') AS DOUBLE) AS heading,
    TRY_CAST(json_extract_string(s, '$[8]') AS BOOLEAN) AS on_ground,
    TRY_CAST(json_extract_string(s, '$[3]') AS BIGINT) AS "timestamp"
  FROM elems
), training_states AS (
  SELECT snapshot_id, state_index, fetched_at, icao24, coalesce(callsign, '') AS callsign,
         origin_country, longitude, latitude, baro_altitude, velocity, vertical_rate, heading,
         on_ground, "timestamp"
  FROM decoded
), fit AS (
  SELECT * FROM training_states
  WHERE coalesce(on_ground = false, false)
    AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
    AND velocity IS NOT NULL AND NOT isnan(velocity)
    AND vertical_rate IS NOT NULL AND NOT isnan(vertical_rate)
    AND heading IS NOT NULL AND NOT isnan(heading)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND baro_altitude > 0 AND velocity >= 0
), latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY icao24
             ORDER BY "timestamp" DESC NULLS LAST, fetched_at DESC, snapshot_id DESC, state_index ASC) AS rn
    FROM fit) WHERE rn = 1
), scaler AS (
  SELECT avg(baro_altitude) AS m0, stddev_pop(baro_altitude) AS s0,
         avg(velocity) AS m1, stddev_pop(velocity) AS s1,
         avg(vertical_rate) AS m2, stddev_pop(vertical_rate) AS s2,
         avg(heading) AS m3, stddev_pop(heading) AS s3,
         avg(longitude) AS m4, stddev_pop(longitude) AS s4,
         avg(latitude) AS m5, stddev_pop(latitude) AS s5
  FROM latest
)"""

_STATE_LIST = """icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity,
       vertical_rate, heading, on_ground, "timestamp\""""

DECODE_SNAPSHOTS_SQL = _DECODED_CTE + """
SELECT snapshot_id, state_index, fetched_at, """ + _STATE_LIST + """
FROM decoded"""

DISTINCT_AIRCRAFT_SQL = _DECODED_CTE + """
SELECT count(*) AS state_rows,
       count(DISTINCT icao24) + CASE WHEN count(*) FILTER (WHERE icao24 IS NULL) > 0 THEN 1 ELSE 0 END AS aircraft
FROM decoded"""

TRAINING_FILTER_SQL = _DECODED_CTE + """
SELECT snapshot_id, state_index, fetched_at, """ + _STATE_LIST + """
FROM fit"""

LATEST_PER_AIRCRAFT_SQL = _DECODED_CTE + """
SELECT icao24, snapshot_id, state_index, fetched_at, callsign, origin_country, longitude, latitude,
       baro_altitude, velocity, vertical_rate, heading, on_ground, "timestamp"
FROM latest"""

TRAINING_FUNNEL_SQL = _DECODED_CTE + """
SELECT (SELECT count(*) FROM decoded) AS collected_rows,
       (SELECT count(*) FROM fit) AS filtered_rows,
       (SELECT count(*) FROM latest) AS prepared_rows,
       CAST(50 AS INTEGER) AS min_rows,
       (SELECT count(*) FROM latest) >= 50 AS enough"""

FIT_SCALER_SQL = _DECODED_CTE + """
SELECT CAST(position AS INTEGER) AS position, feature, mean,
       CASE WHEN sd = 0 THEN 1.0 ELSE sd END AS scale
FROM (
  SELECT 0 AS position, 'baro_altitude' AS feature, m0 AS mean, s0 AS sd FROM scaler UNION ALL
  SELECT 1, 'velocity', m1, s1 FROM scaler UNION ALL
  SELECT 2, 'vertical_rate', m2, s2 FROM scaler UNION ALL
  SELECT 3, 'heading', m3, s3 FROM scaler UNION ALL
  SELECT 4, 'longitude', m4, s4 FROM scaler UNION ALL
  SELECT 5, 'latitude', m5, s5 FROM scaler)"""

STANDARDIZE_FEATURES_SQL = _DECODED_CTE + """
SELECT icao24,
  (baro_altitude - m0) / CASE WHEN s0 = 0 THEN 1.0 ELSE s0 END AS z_baro_altitude,
  (velocity - m1) / CASE WHEN s1 = 0 THEN 1.0 ELSE s1 END AS z_velocity,
  (vertical_rate - m2) / CASE WHEN s2 = 0 THEN 1.0 ELSE s2 END AS z_vertical_rate,
  (heading - m3) / CASE WHEN s3 = 0 THEN 1.0 ELSE s3 END AS z_heading,
  (longitude - m4) / CASE WHEN s4 = 0 THEN 1.0 ELSE s4 END AS z_longitude,
  (latitude - m5) / CASE WHEN s5 = 0 THEN 1.0 ELSE s5 END AS z_latitude
FROM latest, scaler"""

# Baseline: the first five polls by arrival; stop at the first poll where the
# distinct aircraft seen so far (null counted once) reach 800.
_BASELINE_CTE = _DECODED_CTE + """, polls AS (
  SELECT snapshot_id, CAST(row_number() OVER (ORDER BY fetched_at, snapshot_id) AS INTEGER) AS call_number
  FROM api_snapshots ORDER BY fetched_at, snapshot_id LIMIT 5
), base AS (
  SELECT p.call_number, t.* FROM training_states t JOIN polls p USING (snapshot_id)
), first_seen AS (
  SELECT min(call_number) AS call_number FROM base GROUP BY icao24
), seen AS (
  SELECT p.call_number,
         sum((SELECT count(*) FROM first_seen f WHERE f.call_number = p.call_number))
           OVER (ORDER BY p.call_number) AS seen
  FROM polls p
), stop AS (
  SELECT coalesce(min(call_number) FILTER (WHERE seen >= 800), max(call_number)) AS last_call FROM seen
), baseline AS (
  SELECT b.* FROM base b, stop WHERE b.call_number <= stop.last_call
)"""

COLLECT_BASELINE_SQL = _BASELINE_CTE + """
SELECT call_number, snapshot_id, state_index, """ + _STATE_LIST + """
FROM baseline"""

PREPARE_TRAINING_SET_SQL = _BASELINE_CTE + """
SELECT icao24, call_number, snapshot_id, state_index, callsign, origin_country, longitude, latitude,
       baro_altitude, velocity, vertical_rate, heading, on_ground, "timestamp"
FROM (
  SELECT *, row_number() OVER (PARTITION BY icao24
           ORDER BY "timestamp" DESC NULLS LAST, snapshot_id DESC, state_index ASC) AS rn
  FROM baseline
  WHERE coalesce(on_ground = false, false)
    AND baro_altitude IS NOT NULL AND NOT isnan(baro_altitude)
    AND velocity IS NOT NULL AND NOT isnan(velocity)
    AND vertical_rate IS NOT NULL AND NOT isnan(vertical_rate)
    AND heading IS NOT NULL AND NOT isnan(heading)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND baro_altitude > 0 AND velocity >= 0) WHERE rn = 1"""

# Watermark rule of the window stream: before each batch (identified by its
# processing time) the watermark is the greatest event time of earlier batches
# minus 60 s; a row whose window ends at or before it is dropped.
_WATERMARK_CTE = _CLEANED_CTE + """, timed AS (
  SELECT *, "timestamp" - (("timestamp" % 120) + 120) % 120 AS w_start
  FROM cleaned WHERE "timestamp" IS NOT NULL
), per_batch AS (
  SELECT processing_time, max("timestamp") AS mt FROM timed GROUP BY processing_time
), marks AS (
  SELECT processing_time,
         max(mt) OVER (ORDER BY processing_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM per_batch
), judged AS (
  SELECT t.*, to_timestamp(m.seen - 60) AS watermark,
         coalesce(t.w_start + 120 <= m.seen - 60, false) AS late
  FROM timed t JOIN marks m USING (processing_time)
), closed AS (
  SELECT to_timestamp(w_start) AS window_start, to_timestamp(w_start + 120) AS window_end,
         count(icao24) FILTER (WHERE NOT late) AS flight_count,
         round(CAST(avg(vertical_rate) FILTER (WHERE NOT late) AS DECIMAL(28, 10)), 2)::DOUBLE AS avg_vertical_rate
  FROM judged GROUP BY w_start
  HAVING count(*) FILTER (WHERE NOT late) > 0
     AND w_start + 120 <= (SELECT max("timestamp") FROM timed) - 60
)"""

WATERMARK_DROPPED_ROWS_SQL = _WATERMARK_CTE + """
SELECT topic_partition, topic_offset, icao24, to_timestamp("timestamp") AS event_time,
       to_timestamp(w_start) AS window_start, watermark
FROM judged WHERE late"""

TRAFFIC_WINDOWS_STREAM_SQL = _WATERMARK_CTE + """
SELECT window_start, window_end, flight_count, avg_vertical_rate FROM closed"""

TRAFFIC_TREND_SQL = _WATERMARK_CTE + """
SELECT window_start, flight_count, avg_vertical_rate FROM closed ORDER BY window_start"""

# Recent slice: per refresh, the five newest distinct processing times at or
# before the refresh, and every cleaned row of those batches.
_RECENT_CTE = _CLEANED_CTE + """, batches AS (
  SELECT DISTINCT processing_time FROM cleaned
), picked AS (
  SELECT refresh_id, processing_time FROM (
    SELECT r.refresh_id, b.processing_time,
           row_number() OVER (PARTITION BY r.refresh_id ORDER BY b.processing_time DESC) AS k
    FROM dashboard_refreshes r JOIN batches b ON b.processing_time <= r.refreshed_at) WHERE k <= 5
), recent AS (
  SELECT p.refresh_id, c.* FROM picked p JOIN cleaned c USING (processing_time)
), view_refresh AS (
  SELECT refresh_id FROM dashboard_refreshes ORDER BY refreshed_at DESC, refresh_id DESC LIMIT 1
), view_rows AS (
  SELECT * FROM recent WHERE refresh_id = (SELECT refresh_id FROM view_refresh)
)"""

READ_RECENT_FLIGHTS_SQL = _RECENT_CTE + """
SELECT refresh_id, topic_partition, topic_offset, icao24, callsign, origin_country, longitude, latitude,
       baro_altitude, velocity, vertical_rate, heading, on_ground, "timestamp", processing_time
FROM recent"""

MAP_CENTER_SQL = _RECENT_CTE + """
SELECT avg(latitude) AS center_lat, avg(longitude) AS center_lon
FROM view_rows WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

TOP_COUNTRIES_SQL = _RECENT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY flight_count DESC, origin_country COLLATE "binary") AS INTEGER) AS rank_position,
       origin_country, flight_count
FROM (SELECT origin_country, count(*) AS flight_count FROM view_rows
      WHERE origin_country IS NOT NULL GROUP BY origin_country
      ORDER BY flight_count DESC, origin_country COLLATE "binary" LIMIT 10)"""

# The last observation of each aircraft and second, from messages and snapshot states cleaned alike.
POSITION_HISTORY_SQL = _PARSED_CTE + _DECODED_CTE.replace("WITH snaps", ", snaps", 1) + """
, observed AS (
  SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity, vertical_rate, heading,
         on_ground, "timestamp", broker_time AS arrived, 1 AS feed, topic_offset AS a, topic_partition AS b FROM parsed
  UNION ALL
  SELECT icao24, callsign, origin_country, longitude, latitude, baro_altitude, velocity, vertical_rate, heading,
         on_ground, "timestamp", fetched_at, 0, snapshot_id, -state_index FROM decoded
)
SELECT lower(icao24) AS icao24, "timestamp", trim(callsign, ' ') AS callsign, trim(origin_country, ' ') AS origin_country,
       longitude, latitude, baro_altitude, velocity, vertical_rate, heading, on_ground,
       count(*) OVER (PARTITION BY lower(icao24), "timestamp") AS observations
FROM observed
WHERE "timestamp" IS NOT NULL AND icao24 IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND baro_altitude IS NOT NULL AND coalesce(baro_altitude > 0 OR velocity >= 0, false)
QUALIFY row_number() OVER (PARTITION BY lower(icao24), "timestamp" ORDER BY arrived DESC, feed DESC, a DESC, b DESC) = 1"""

_TRACKS_CTE = """
WITH history AS (""" + POSITION_HISTORY_SQL + """), steps AS (
  SELECT *, coalesce("timestamp" - lag("timestamp") OVER w > 900, true) AS starts,
         lag(latitude) OVER w AS lat, lag(longitude) OVER w AS lon,
         coalesce(vertical_rate < -15, false) AS descent, coalesce(velocity > 400, false) AS fast,
         coalesce(baro_altitude < 500 AND NOT on_ground, false) AS low
  FROM history WINDOW w AS (PARTITION BY icao24 ORDER BY "timestamp")
), numbered AS (
  SELECT *, sum(starts::INT) OVER w AS track_number,
         sum((starts OR NOT (descent OR low OR fast))::INT) OVER w AS run
  FROM steps WINDOW w AS (PARTITION BY icao24 ORDER BY "timestamp")
)"""

FLIGHT_TRACKS_SQL = _TRACKS_CTE + """
SELECT icao24, track_number::INT AS track_number, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(*) AS positions,
       sum(CASE WHEN starts THEN 0.0 ELSE 2 * 6371.0 * asin(sqrt(least(1.0, sin(radians(latitude - lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(longitude - lon) / 2) ** 2))) END) AS distance_km,
       max(baro_altitude) AS max_altitude, max_by(callsign, "timestamp") FILTER (WHERE callsign <> '') AS callsign
FROM numbered GROUP BY icao24, track_number"""

SAFETY_INCIDENTS_SQL = _TRACKS_CTE + """
SELECT icao24, min("timestamp") AS started_at, max("timestamp") AS ended_at, count(*) AS positions,
       bool_or(descent) AS descent, bool_or(low) AS low, bool_or(fast) AS fast
FROM numbered WHERE descent OR low OR fast GROUP BY icao24, run"""

_DISTANCE_SQL = """2 * 6371.0 * asin(sqrt(least(1.0, sin(radians({b}.latitude - {a}.latitude) / 2) ** 2
    + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * sin(radians({b}.longitude - {a}.longitude) / 2) ** 2)))"""

# Every position beside the one before it.
POSITION_JUMPS_SQL = """
WITH history AS (""" + POSITION_HISTORY_SQL + """), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY "timestamp") AS n FROM history
), steps AS (
  SELECT b.icao24, b."timestamp", a."timestamp" AS previous_timestamp, """ + _DISTANCE_SQL.format(a="a", b="b") + """ AS distance_km,
         b.velocity
  FROM numbered a JOIN numbered b ON a.icao24 = b.icao24 AND b.n = a.n + 1
)
SELECT icao24, "timestamp", previous_timestamp, distance_km,
       distance_km * 1000 / ("timestamp" - previous_timestamp) AS implied_speed, velocity
FROM steps WHERE distance_km * 1000 / ("timestamp" - previous_timestamp) > 400"""

# All pairs of airborne positions of one moment, without a grid.
CLOSE_ENCOUNTERS_SQL = """
WITH history AS (""" + POSITION_HISTORY_SQL + """), air AS (SELECT * FROM history WHERE NOT on_ground), pairs AS (
  SELECT a.icao24 AS icao24_a, b.icao24 AS icao24_b, greatest(a."timestamp", b."timestamp") AS moment,
         """ + _DISTANCE_SQL.format(a="a", b="b") + """ AS km
  FROM air a JOIN air b ON b."timestamp" BETWEEN a."timestamp" - 10 AND a."timestamp" + 10 AND a.icao24 < b.icao24
  WHERE abs(a.baro_altitude - b.baro_altitude) < 300
), begun AS (
  SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY icao24_a, icao24_b ORDER BY moment) > 900, true) AS begins
  FROM pairs WHERE km < 9.26
), numbered AS (
  SELECT *, sum(begins::INT) OVER (PARTITION BY icao24_a, icao24_b ORDER BY moment RANGE UNBOUNDED PRECEDING) AS number
  FROM begun
)
SELECT icao24_a, icao24_b, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS close_pairs, min(km) AS closest_km
FROM numbered GROUP BY icao24_a, icao24_b, number"""

FLIGHT_LEGS_SQL = _PARSED_CTE + _DECODED_CTE.replace("WITH snaps", ", snaps", 1) + """
, reports AS (
  SELECT lower(icao24) AS icao24, "timestamp", on_ground, callsign, broker_time AS arrived, 1 AS feed, topic_offset AS a,
         topic_partition AS b FROM parsed
  UNION ALL
  SELECT lower(icao24), "timestamp", on_ground, callsign, fetched_at, 0, snapshot_id, -state_index FROM decoded
), last AS (
  SELECT * FROM reports WHERE icao24 IS NOT NULL AND "timestamp" IS NOT NULL AND on_ground IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY icao24, "timestamp" ORDER BY arrived DESC, feed DESC, a DESC, b DESC) = 1
), sides AS (
  SELECT *, CASE WHEN "timestamp" - lag("timestamp") OVER w <= 900 THEN lag(on_ground) OVER w END AS ground_before,
         CASE WHEN lead("timestamp") OVER w - "timestamp" <= 900 THEN lead(on_ground) OVER w END AS ground_after,
         lag("timestamp") OVER w AS before, lead("timestamp") OVER w AS after
  FROM last WINDOW w AS (PARTITION BY icao24 ORDER BY "timestamp")
), legs AS (
  SELECT *, sum((ground_before IS DISTINCT FROM false)::INT) OVER (PARTITION BY icao24 ORDER BY "timestamp") AS leg
  FROM sides WHERE NOT on_ground
)
SELECT icao24, min("timestamp") AS first_airborne, max("timestamp") AS last_airborne,
       max(before) FILTER (WHERE ground_before) AS departed_at, max(after) FILTER (WHERE ground_after) AS landed_at,
       count(*) AS positions, max_by(trim(callsign, ' '), "timestamp") FILTER (WHERE trim(callsign, ' ') <> '') AS callsign
FROM legs GROUP BY icao24, leg"""

LOST_CONTACT_STREAM_SQL = _CLEANED_CTE + """, heard AS (
  SELECT lower(c.icao24) AS icao24, m.broker_time AS last_heard, c.callsign, c.latitude, c.longitude, c.baro_altitude, c.on_ground,
         coalesce(lead(m.broker_time) OVER (PARTITION BY lower(c.icao24)
                                            ORDER BY m.broker_time, c.topic_offset, c.topic_partition),
                  (SELECT max(broker_time) FROM position_messages)) AS until
  FROM cleaned c JOIN (SELECT DISTINCT topic_partition, topic_offset, broker_time FROM position_messages) m
       USING (topic_partition, topic_offset)
)
SELECT icao24, last_heard, callsign, latitude, longitude, baro_altitude
FROM heard WHERE NOT on_ground AND until - last_heard > INTERVAL 900 SECONDS"""

QUARANTINE_MESSAGES_SQL = _PARSED_CTE + """, judged AS (
  SELECT *, list_filter([CASE WHEN icao24 IS NULL THEN 'icao24' END, CASE WHEN latitude IS NULL THEN 'latitude' END,
                         CASE WHEN longitude IS NULL THEN 'longitude' END,
                         CASE WHEN baro_altitude IS NULL THEN 'baro_altitude' END], lambda x: x IS NOT NULL) AS missing
  FROM parsed
)
SELECT topic_partition, topic_offset, broker_time,
       CASE WHEN j IS NULL THEN 'unreadable' WHEN len(missing) > 0 THEN 'incomplete' ELSE 'implausible' END AS reason,
       CASE WHEN j IS NULL THEN [] ELSE missing END AS missing_fields, payload
FROM judged WHERE len(missing) > 0 OR NOT coalesce(baro_altitude > 0 OR velocity >= 0, false)"""

# Both sides' values counted per feature, and the greatest gap between their running shares.
FEATURE_DRIFT_SQL = f"""
WITH train AS ({LATEST_PER_AIRCRAFT_SQL}), live AS ({IMPUTE_FEATURES_SQL}), fitted AS ({FIT_SCALER_SQL}),
both_sides AS (
  SELECT 1 AS t, 0 AS l, baro_altitude, velocity, vertical_rate, heading, longitude, latitude FROM train
  UNION ALL
  SELECT 0, 1, baro_altitude, velocity, vertical_rate, heading, longitude, latitude FROM live
), counted AS (
  SELECT feature, value, sum(t) AS t, sum(l) AS l
  FROM both_sides UNPIVOT (value FOR feature IN
       (baro_altitude, velocity, vertical_rate, heading, longitude, latitude))
  GROUP BY feature, value
), shares AS (
  SELECT *, sum(t) OVER upto / sum(t) OVER (PARTITION BY feature) AS t_share,
         sum(l) OVER upto / sum(l) OVER (PARTITION BY feature) AS l_share
  FROM counted WINDOW upto AS (PARTITION BY feature ORDER BY value)
)
SELECT position, feature, CAST(sum(t) AS BIGINT) AS training_rows, CAST(sum(l) AS BIGINT) AS live_rows,
       sum(value * l) / sum(l) AS live_mean,
       (sum(value * l) / sum(l) - any_value(mean)) / any_value(scale) AS shift,
       max(abs(t_share - l_share)) AS ks
FROM shares JOIN fitted USING (feature) GROUP BY position, feature"""
