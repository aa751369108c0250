, vals AS (
    SELECT 'sales' AS m, koef_change_sale AS x FROM slice
    UNION ALL SELECT 'revenue', koef_change_revenue FROM slice
    UNION ALL SELECT 'profit', koef_change_profit FROM slice
),
binned AS (
    SELECT b.bin, v.m FROM vals v JOIN bins b ON v.x > b.lo AND v.x <= b.hi
    WHERE v.x IS NOT NULL AND NOT isnan(v.x) AND v.x <> 0 AND v.x <> '-inf'::DOUBLE
),
total AS (SELECT count(*) AS n FROM slice)
SELECT CAST(b.bin AS INTEGER) AS bin,
       '(' || CAST(b.lo AS VARCHAR) || ', ' || CAST(b.hi AS VARCHAR) || ']' AS label,
       count(CASE WHEN x.m = 'sales' THEN 1 END) AS sales, count(CASE WHEN x.m = 'revenue' THEN 1 END) AS revenue,
       count(CASE WHEN x.m = 'profit' THEN 1 END) AS profit,
       CASE WHEN t.n > 0 THEN round(100.0 * count(CASE WHEN x.m = 'sales' THEN 1 END) / t.n, 4) END AS sales_pct,
       CASE WHEN t.n > 0 THEN round(100.0 * count(CASE WHEN x.m = 'revenue' THEN 1 END) / t.n, 4) END AS revenue_pct,
       CASE WHEN t.n > 0 THEN round(100.0 * count(CASE WHEN x.m = 'profit' THEN 1 END) / t.n, 4) END AS profit_pct
FROM bins b LEFT JOIN binned x ON b.bin = x.bin CROSS JOIN total t
GROUP BY b.bin, b.lo, b.hi, t.n
