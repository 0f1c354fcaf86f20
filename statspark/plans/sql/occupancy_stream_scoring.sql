WITH parsed AS (
    SELECT DISTINCT ON (reading_id) reading_id, room_id, source_file, row_no, date,
           CAST(CASE WHEN regexp_full_match(trim(date), '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) AS ts,
           temperature, humidity, light, co2, humidity_ratio, occupancy
    FROM occupancy_readings
), clean AS (
    SELECT * FROM parsed
    WHERE ts IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND light IS NOT NULL
      AND co2 IS NOT NULL AND humidity_ratio IS NOT NULL AND occupancy IS NOT NULL
)
SELECT reading_id, room_id, ts, ((0.0 + light * 0.01) + co2 * 0.002) - 3.4 AS score,
       CAST(CASE WHEN ((0.0 + light * 0.01) + co2 * 0.002) - 3.4 >= 0 THEN 1 ELSE -1 END AS INTEGER) AS prediction,
       CAST(CASE WHEN occupancy = 1 THEN 1 ELSE -1 END AS INTEGER) AS truth
FROM clean
