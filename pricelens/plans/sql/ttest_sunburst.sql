, chosen AS (
    SELECT r.* FROM test_results r
    WHERE EXISTS (SELECT 1 FROM selected_all s
                  WHERE s.product_code = r.product_code AND s.current_price_date = r.current_price_date)
),
long AS (
    SELECT 'sales' AS metric, tt_string_conclusion_sales AS conclusion FROM chosen
    UNION ALL SELECT 'revenue', tt_string_conclusion_revenue FROM chosen
    UNION ALL SELECT 'profit', tt_string_conclusion_profit FROM chosen
)
SELECT metric, conclusion, count(*) AS repricings FROM long GROUP BY metric, conclusion
