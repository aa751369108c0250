, gaps AS (
    SELECT f.category_id,
           CASE WHEN f.category_id IS NULL THEN 'no_category'
                WHEN NOT EXISTS (SELECT 1 FROM weekly_seasonality w
                                 WHERE w.category_id = f.category_id) THEN 'category_without_factors'
                WHEN NOT EXISTS (SELECT 1 FROM weekly_seasonality w
                                 WHERE w.category_id = f.category_id
                                   AND w.week_number = weekofyear(f.date)) THEN 'week_missing'
                WHEN EXISTS (SELECT 1 FROM weekly_seasonality w
                             WHERE w.category_id = f.category_id AND w.week_number = weekofyear(f.date)
                               AND w.week_seasonal_factor IS NULL) THEN 'null_factor'
           END AS reason
    FROM fact f
),
names AS (SELECT * FROM (VALUES ('no_category'), ('category_without_factors'), ('week_missing'),
                                ('null_factor')) t(reason))
SELECT n.reason, count(g.reason) AS fact_rows, count(DISTINCT g.category_id) AS categories
FROM names n LEFT JOIN gaps g ON n.reason = g.reason
GROUP BY n.reason
