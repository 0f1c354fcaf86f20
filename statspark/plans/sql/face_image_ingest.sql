WITH valid AS (
    SELECT * FROM (SELECT DISTINCT ON (image_id) * FROM face_images)
    WHERE pixels IS NOT NULL AND len(pixels) = height * width
), sides AS (
    SELECT v.*, CASE WHEN s.rk <= 2 THEN 'holdout' ELSE 'train' END AS split
    FROM valid v JOIN (SELECT subject_id, row_number() OVER (ORDER BY subject_id DESC) AS rk
                       FROM (SELECT DISTINCT subject_id FROM valid)) s USING (subject_id)
)
SELECT image_id, subject_id, shot_no, height, width, pixels FROM valid
