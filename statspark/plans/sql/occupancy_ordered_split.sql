WITH parsed AS (
    SELECT DISTINCT ON (reading_id) reading_id, room_id, source_file, row_no, date,
           CAST(CASE WHEN regexp_full_match(trim(date), '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$') THEN try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) AS ts,
           temperature, humidity, light, co2, humidity_ratio, occupancy
    FROM occupancy_readings
), clean AS (
    SELECT * FROM parsed
    WHERE ts IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL AND light IS NOT NULL
      AND co2 IS NOT NULL AND humidity_ratio IS NOT NULL AND occupancy IS NOT NULL
), ranked AS (
    SELECT reading_id, row_number() OVER (ORDER BY reading_id) AS rn, count(*) OVER () AS n FROM clean
)
SELECT reading_id,
       CASE WHEN rn <= round_even(0.7::DOUBLE * n, 0) THEN 'train'
            WHEN rn <= round_even(0.7::DOUBLE * n, 0) + round_even(0.2::DOUBLE * n, 0) THEN 'val'
            ELSE 'test' END AS split
FROM ranked
