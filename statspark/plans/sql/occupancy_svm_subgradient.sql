WITH parsed AS (
    SELECT DISTINCT ON (reading_id) reading_id, room_id, source_file, row_no, date,
           CAST(CASE WHEN regexp_full_match(trim(date), '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) AS ts,
           temperature, humidity, light, co2, humidity_ratio, occupancy
    FROM occupancy_readings
), clean AS (
    SELECT * FROM parsed
    WHERE ts IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND light IS NOT NULL
      AND co2 IS NOT NULL AND humidity_ratio IS NOT NULL AND occupancy IS NOT NULL
), data AS (
    SELECT (co2 - 700.0) / 300.0 AS x1, (light - 200.0) / 200.0 AS x2,
           CASE WHEN occupancy = 1 THEN 1.0 ELSE -1.0 END AS y
    FROM clean
), steps AS (
    SELECT * FROM (WITH RECURSIVE s(k, w1, w2, b) AS (
        SELECT 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE
        UNION ALL
        SELECT k + 1,
               w1 - 0.5 * (2.0 * 0.01 * w1 - sum(CASE WHEN y * (((0.0 + x1 * w1) + x2 * w2) - b) < 1 THEN y * x1 ELSE 0.0 END) / count(*)),
               w2 - 0.5 * (2.0 * 0.01 * w2 - sum(CASE WHEN y * (((0.0 + x1 * w1) + x2 * w2) - b) < 1 THEN y * x2 ELSE 0.0 END) / count(*)),
               b - 0.5 * (sum(CASE WHEN y * (((0.0 + x1 * w1) + x2 * w2) - b) < 1 THEN y ELSE 0.0 END) / count(*))
        FROM s, data WHERE k < 20 GROUP BY k, w1, w2, b
    ) SELECT * FROM s)
), final AS (SELECT w1, w2, b FROM steps WHERE k = 20)
SELECT w1, w2, b,
       avg(greatest(0.0, 1.0 - y * (((0.0 + x1 * w1) + x2 * w2) - b))) + 0.01 * (w1 * w1 + w2 * w2) AS objective
FROM final, data GROUP BY w1, w2, b
