WITH parsed AS (
    SELECT DISTINCT ON (reading_id) reading_id, room_id, source_file, row_no, date,
           CAST(CASE WHEN regexp_full_match(trim(date), '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) AS ts,
           temperature, humidity, light, co2, humidity_ratio, occupancy
    FROM occupancy_readings
), clean AS (
    SELECT * FROM parsed
    WHERE ts IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND light IS NOT NULL
      AND co2 IS NOT NULL AND humidity_ratio IS NOT NULL AND occupancy IS NOT NULL
), counts AS (
    SELECT l.occupancy, coalesce(c.n, 0)::BIGINT AS n
    FROM (SELECT 0 AS occupancy UNION ALL SELECT 1) l
    LEFT JOIN (SELECT occupancy, count(*) AS n FROM clean GROUP BY occupancy) c USING (occupancy)
)
SELECT CAST(occupancy AS INTEGER) AS occupancy, n, round_even((n::DOUBLE / sum(n) OVER ()) * 1000.0, 0) / 1000.0 AS share FROM counts
