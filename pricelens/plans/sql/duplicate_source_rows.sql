SELECT 'sales_register' AS table_name,
       (SELECT count(*) FROM sales_register) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sales_register)) AS distinct_rows,
       (SELECT count(*) FROM (SELECT DISTINCT recorder_id, line_number, recorded_at FROM sales_register))
       - (SELECT count(*) FROM (SELECT DISTINCT recorder_id, line_number FROM sales_register)) AS superseded
UNION ALL
SELECT 'price_change_coefficients', (SELECT count(*) FROM price_change_coefficients),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM price_change_coefficients)), NULL
UNION ALL
SELECT 'pricing_final', (SELECT count(*) FROM pricing_final),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM pricing_final)), NULL
