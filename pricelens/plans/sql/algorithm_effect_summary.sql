, names AS (
    SELECT DISTINCT f.product_code, a.current_price_date, a.algorithm_name
    FROM (SELECT DISTINCT product_code, product_id FROM fact_coded) f
    JOIN algorithms a ON a.product_id = f.product_id
    WHERE a.algorithm_name IS NOT NULL
),
tagged AS (
    SELECT r.*, n.algorithm_name FROM test_results r
    LEFT JOIN names n ON n.product_code = r.product_code AND n.current_price_date = r.current_price_date
),
long AS (
    SELECT algorithm_name, 'sales' AS metric, tt_string_conclusion_sales AS conclusion FROM tagged
    UNION ALL SELECT algorithm_name, 'revenue', tt_string_conclusion_revenue FROM tagged
    UNION ALL SELECT algorithm_name, 'profit', tt_string_conclusion_profit FROM tagged
)
SELECT algorithm_name, metric, conclusion, count(*) AS repricings FROM long GROUP BY ALL
