, product_days AS (
    SELECT h.department_name, CAST(isodow(f.date) - 1 AS INTEGER) AS week_day,
           f.clean_count_sale, f.fact_revenue_clean, f.fact_profit_clean
    FROM fact f LEFT JOIN hierarchy h ON f.category_id = h.category_id
    WHERE f.date BETWEEN DATE '2023-01-01' AND DATE '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY f.product_id, f.date
                               ORDER BY f.clean_count_sale DESC, f.fact_revenue_clean DESC, f.fact_profit_clean DESC) = 1
), per AS (
    SELECT department_name, week_day, count(*) AS rows,
           sum(clean_count_sale) AS clean_count_sale, sum(fact_revenue_clean) AS fact_revenue_clean,
           sum(fact_profit_clean) AS fact_profit_clean, avg(clean_count_sale) AS mean_clean_count_sale
    FROM product_days GROUP BY department_name, week_day
)
SELECT *, CASE WHEN sum(clean_count_sale) OVER (PARTITION BY department_name) <> 0
               THEN clean_count_sale / sum(clean_count_sale) OVER (PARTITION BY department_name) END AS sales_share
FROM per
