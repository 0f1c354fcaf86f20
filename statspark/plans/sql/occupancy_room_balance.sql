WITH clean AS (
    SELECT DISTINCT ON (reading_id) reading_id, room_id, occupancy
    FROM occupancy_readings
    WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND light IS NOT NULL AND co2 IS NOT NULL
      AND humidity_ratio IS NOT NULL AND occupancy IS NOT NULL
      AND regexp_full_match(trim(date), '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
      AND try_strptime(trim(date), '%Y-%m-%d %H:%M:%S') IS NOT NULL
)
SELECT room_id, count(*)::BIGINT AS n, count_if(occupancy = 1)::BIGINT AS n_occupied,
       round_even(1000.0 * count_if(occupancy = 1)::DOUBLE / count(*)::DOUBLE, 0) / 1000.0 AS share
FROM clean GROUP BY room_id
