WITH parsed AS (
    SELECT DISTINCT ON (reading_id) reading_id, room_id, date,
           CAST(CASE WHEN regexp_full_match(trim(date), '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) AS ts,
           temperature, humidity, light, co2, humidity_ratio, occupancy
    FROM occupancy_readings
), clean AS (
    SELECT *, ((0.0 + light * 0.01) + co2 * 0.002) - 3.4 >= 0 AS reported FROM parsed
    WHERE ts IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND light IS NOT NULL
      AND co2 IS NOT NULL AND humidity_ratio IS NOT NULL AND occupancy IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE occupancy <> 1) OVER (PARTITION BY room_id ORDER BY ts, reading_id) AS breaks FROM clean
)
SELECT arg_min(reading_id, (ts, reading_id)) AS first_reading_id, room_id, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS n_readings, count(*) FILTER (WHERE reported) AS n_detected,
       min(ts) FILTER (WHERE reported) AS detected_at,
       CAST(date_diff('second', min(ts), min(ts) FILTER (WHERE reported)) AS BIGINT) AS delay_s
FROM numbered WHERE occupancy = 1 GROUP BY room_id, breaks
