SELECT 'sales_and_coeffs' AS table_name, true AS present, (SELECT count(*) FROM fact) AS row_count
UNION ALL SELECT 'hierarchy', true, (SELECT count(*) FROM hierarchy)
UNION ALL SELECT 'algorithms_reprices', true, (SELECT count(*) FROM algorithms)
UNION ALL SELECT 'assortment_status_products', true, (SELECT count(*) FROM status)
UNION ALL SELECT 'write_date', true, 1
UNION ALL SELECT 't_test_results', true, (SELECT count(*) FROM test_results)
UNION ALL SELECT 'k_metrics_new', true, (SELECT count(*) FROM k_metrics)
