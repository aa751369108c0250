, delays AS (
    SELECT epoch_us(recorded_at) - epoch_us(period) AS d FROM current_lines
),
bucketed AS (
    SELECT CASE WHEN d < 0 THEN 'negative' WHEN d <= 3600000000 THEN 'hour'
                WHEN d <= 86400000000 THEN 'day' WHEN d <= 604800000000 THEN 'week'
                ELSE 'later' END AS bucket
    FROM delays
),
names AS (SELECT * FROM (VALUES ('negative'), ('hour'), ('day'), ('week'), ('later')) t(bucket))
SELECT n.bucket, count(b.bucket) AS lines,
       count(b.bucket) / (SELECT count(*) FROM current_lines)::DOUBLE AS share
FROM names n LEFT JOIN bucketed b ON n.bucket = b.bucket
GROUP BY n.bucket
