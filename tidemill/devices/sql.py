"""DuckDB reference SQL that defines the expected results of the device queries in tests."""

PARSED_LINES = r"""
fields AS (
    SELECT *, string_split(line_text, CASE feed WHEN 'device_file' THEN chr(9) ELSE ' ' END) AS field
    FROM feed_lines WHERE feed IN ('device_file', 'device_socket')
),
parsed AS (
    SELECT *, field[1] AS device, field[2] AS device_type, try_cast(field[3] AS DOUBLE) AS signal,
           CASE WHEN len(field) < 4 THEN 'too_few_fields'
                WHEN NOT regexp_full_match(field[3], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  OR NOT coalesce(isfinite(signal), false) THEN 'bad_signal'
                WHEN NOT regexp_full_match(field[4], '(19\d\d|2\d\d\d)-\d\d?-\d\d?') THEN 'bad_date'
           END AS reason
    FROM fields
),
logged AS (SELECT * FROM parsed WHERE feed = 'device_file' AND reason IS NULL),
streamed AS (SELECT * FROM parsed WHERE feed = 'device_socket' AND reason IS NULL)
"""

TYPE_REPORT = f"""
WITH {PARSED_LINES}
SELECT device_type, count(*) AS readings, avg(signal) AS avg_signal,
       count(*) FILTER (signal > 2.2) AS strong_readings
FROM logged GROUP BY device_type
"""

REJECTED_LINES = f"WITH {PARSED_LINES} SELECT line_id, feed, line_text, reason FROM parsed WHERE reason IS NOT NULL"

DEVICE_COUNTS = f"WITH {PARSED_LINES} SELECT device, count(*) AS readings FROM streamed GROUP BY device"

HEAVY_SENDERS = f"""
SELECT device, readings, readings / sum(readings) OVER () AS share
FROM ({DEVICE_COUNTS}) QUALIFY readings * count(*) OVER () > 2 * sum(readings) OVER ()
"""

TYPE_AVERAGES = f"""
WITH {PARSED_LINES}
SELECT device_type, count(*) AS readings, avg(signal) AS avg_signal FROM streamed GROUP BY device_type
"""

UNLISTED_TYPE_AVERAGES = (
    f"SELECT * FROM ({TYPE_AVERAGES}) ANTI JOIN device_types USING (device_type)"
)

STRONG_SIGNALS = (
    f"WITH {PARSED_LINES} SELECT line_id, device FROM streamed WHERE signal > 10"
)

EXPORTED_READINGS = (
    f"WITH {PARSED_LINES} SELECT line_id, device, device_type, signal FROM streamed"
)

MINUTE_COUNTS = f"""
WITH {PARSED_LINES}
SELECT date_trunc('minute', sent_at) AS minute_start, device_type, count(*) AS readings, max(signal) AS max_signal
FROM streamed WHERE sent_at IS NOT NULL GROUP BY ALL
"""

PEAK_MINUTES = f"""
WITH {PARSED_LINES}
SELECT time_bucket(INTERVAL 10 MINUTE, minute_start) AS window_start, device_type, count(*) AS active_minutes,
       max(readings) AS peak_readings, sum(readings)::BIGINT AS readings
FROM ({MINUTE_COUNTS})
WHERE window_start + INTERVAL 20 MINUTE <= (SELECT max(sent_at) FROM streamed)
GROUP BY ALL
"""

ALARM_FLAGS = f"""
WITH {PARSED_LINES}
SELECT line_id, device, device_type, signal, type_group, signal > alarm_above AS alarm
FROM streamed JOIN device_types USING (device_type)
"""

READINGS_WITH_DEVICE_TYPES = f"""
WITH {PARSED_LINES}
SELECT line_id, device, sheet.device_type, signal, type_group
FROM logged RIGHT JOIN device_types sheet ON logged.device_type = sheet.device_type
"""
