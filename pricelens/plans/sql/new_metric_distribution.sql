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
vals AS (
    SELECT metric, 'sales' AS m, koef_change_sale AS x FROM both_slices
    UNION ALL SELECT metric, 'revenue', koef_change_revenue FROM both_slices
    UNION ALL SELECT metric, 'profit', koef_change_profit FROM both_slices
),
binned AS (
    SELECT v.metric, b.bin, v.m FROM vals v JOIN bins b ON v.x > b.lo AND v.x <= b.hi
    WHERE v.x IS NOT NULL AND NOT isnan(v.x) AND v.x <> 0 AND v.x <> '-inf'::DOUBLE
),
totals AS (SELECT metric, count(*) AS n FROM both_slices GROUP BY metric),
grid AS (SELECT t.metric, t.n, b.* FROM (SELECT * FROM (VALUES ('old'), ('new')) v(metric)) mm
         LEFT JOIN totals t USING (metric) CROSS JOIN bins b)
SELECT g.metric, CAST(g.bin AS INTEGER) AS bin,
       '(' || CAST(g.lo AS VARCHAR) || ', ' || CAST(g.hi AS VARCHAR) || ']' AS label,
       count(CASE WHEN x.m = 'sales' THEN 1 END) AS sales,
       count(CASE WHEN x.m = 'revenue' THEN 1 END) AS revenue,
       count(CASE WHEN x.m = 'profit' THEN 1 END) AS profit,
       CASE WHEN g.n > 0 THEN round(100.0 * count(CASE WHEN x.m = 'sales' THEN 1 END) / g.n, 4) END AS sales_pct,
       CASE WHEN g.n > 0 THEN round(100.0 * count(CASE WHEN x.m = 'revenue' THEN 1 END) / g.n, 4) END AS revenue_pct,
       CASE WHEN g.n > 0 THEN round(100.0 * count(CASE WHEN x.m = 'profit' THEN 1 END) / g.n, 4) END AS profit_pct
FROM grid g LEFT JOIN binned x ON x.metric = g.metric AND x.bin = g.bin
GROUP BY g.metric, g.bin, g.lo, g.hi, g.n
