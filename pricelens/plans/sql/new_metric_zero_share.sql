, new_slice AS (
    SELECT product_code, current_price_date,
           arg_min_null(koef_change_sale, product_id) AS koef_change_sale,
           arg_min_null(koef_change_revenue, product_id) AS koef_change_revenue,
           arg_min_null(koef_change_profit, product_id) AS koef_change_profit
    FROM k_metrics WHERE product_code IS NOT NULL GROUP BY ALL
),
both_slices AS (
    SELECT 'old' AS metric, s.* FROM slice s
    WHERE EXISTS (SELECT 1 FROM selected_all e
                  WHERE e.product_code = s.product_code AND e.current_price_date = s.current_price_date)
    UNION ALL
    SELECT 'new', s.* FROM new_slice s
    WHERE EXISTS (SELECT 1 FROM selected_all e
                  WHERE e.product_code = s.product_code AND e.current_price_date = s.current_price_date)
),
metrics AS (SELECT * FROM (VALUES ('old'), ('new')) v(metric)),
z AS (
    SELECT m.metric, count(b.metric) AS n,
           count_if(koef_change_sale = 0) AS s_any,
           count_if(koef_change_sale = 0 AND coalesce(koef_change_revenue <> 0, true)
                    AND coalesce(koef_change_profit <> 0, true)) AS s_only,
           count_if(koef_change_profit = 0) AS p_any,
           count_if(koef_change_profit = 0 AND coalesce(koef_change_sale <> 0, true)
                    AND coalesce(koef_change_revenue <> 0, true)) AS p_only,
           count_if(koef_change_revenue = 0) AS r_any,
           count_if(koef_change_revenue = 0 AND coalesce(koef_change_sale <> 0, true)
                    AND coalesce(koef_change_profit <> 0, true)) AS r_only
    FROM metrics m LEFT JOIN both_slices b ON b.metric = m.metric
    GROUP BY m.metric
),
rows AS (
    SELECT metric, 'koef_change_sale' AS coefficient, 'Коэффициент изменения продаж ("КПРОД")' AS label,
           coalesce(s_any, 0) AS a, coalesce(s_only, 0) AS o, n FROM z
    UNION ALL SELECT metric, 'koef_change_profit', 'Коэффициент изменения прибыли ("КПРИБ")',
           coalesce(p_any, 0), coalesce(p_only, 0), n FROM z
    UNION ALL SELECT metric, 'koef_change_revenue', 'Коэффициент изменения оборота ("КОБ")',
           coalesce(r_any, 0), coalesce(r_only, 0), n FROM z
)
SELECT metric, coefficient, label, a AS any_zero_count,
       CASE WHEN n > 0 THEN round(100.0 * a / n, 3) END AS any_zero_pct,
       o AS only_zero_count, CASE WHEN n > 0 THEN round(100.0 * o / n, 3) END AS only_zero_pct,
       n AS all_reprices_count
FROM rows
