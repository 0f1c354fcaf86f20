WITH valid AS (
    SELECT * FROM (SELECT DISTINCT ON (image_id) * FROM face_images)
    WHERE pixels IS NOT NULL AND len(pixels) = height * width
), sides AS (
    SELECT v.*, CASE WHEN s.rk <= 2 THEN 'holdout' ELSE 'train' END AS split
    FROM valid v JOIN (SELECT subject_id, row_number() OVER (ORDER BY subject_id DESC) AS rk
                       FROM (SELECT DISTINCT subject_id FROM valid)) s USING (subject_id)
), px AS (
    SELECT unnest(pixels) AS v, generate_subscripts(pixels, 1) AS pixel FROM sides WHERE split = 'train'
), m AS (
    SELECT list(mean ORDER BY pixel) AS mean FROM (SELECT pixel, avg(v) AS mean FROM px GROUP BY pixel)
)
SELECT image_id, list_transform(pixels, lambda x, i: x - m.mean[i]) AS centred FROM sides, m
