, src AS (SELECT * FROM slice s WHERE EXISTS (SELECT 1 FROM selected_all e
    WHERE e.product_code = s.product_code AND e.current_price_date = s.current_price_date)),
z AS (
    SELECT count(*) AS n,
           count_if(koef_change_sale = 0) AS s_any,
           count_if(koef_change_sale = 0 AND coalesce(koef_change_revenue <> 0, true)
                    AND coalesce(koef_change_profit <> 0, true)) AS s_only,
           count_if(koef_change_profit = 0) AS p_any,
           count_if(koef_change_profit = 0 AND coalesce(koef_change_sale <> 0, true)
                    AND coalesce(koef_change_revenue <> 0, true)) AS p_only,
           count_if(koef_change_revenue = 0) AS r_any,
           count_if(koef_change_revenue = 0 AND coalesce(koef_change_sale <> 0, true)
                    AND coalesce(koef_change_profit <> 0, true)) AS r_only
    FROM src
),
rows AS (
    SELECT 'koef_change_sale' AS coefficient, 'Коэффициент изменения продаж ("КПРОД")' AS label,
           s_any AS a, s_only AS o, n FROM z
    UNION ALL SELECT 'koef_change_profit', 'Коэффициент изменения прибыли ("КПРИБ")', p_any, p_only, n FROM z
    UNION ALL SELECT 'koef_change_revenue', 'Коэффициент изменения оборота ("КОБ")', r_any, r_only, n FROM z
)
SELECT coefficient, label, a AS any_zero_count,
       CASE WHEN n > 0 THEN round(100.0 * a / n, 3) END AS any_zero_pct,
       o AS only_zero_count, CASE WHEN n > 0 THEN round(100.0 * o / n, 3) END AS only_zero_pct,
       n AS all_reprices_count
FROM rows
