SELECT 'sales_and_coeffs' AS table_name, (SELECT count(*) FROM fact) AS row_count
UNION ALL SELECT 'hierarchy', (SELECT count(*) FROM hierarchy)
UNION ALL SELECT 'algorithms_reprices', (SELECT count(*) FROM algorithms)
UNION ALL SELECT 'assortment_status_products', (SELECT count(*) FROM status)
UNION ALL SELECT 'write_date', 1
UNION ALL SELECT 't_test_results', (SELECT count(*) FROM test_results)
UNION ALL SELECT 'k_metrics_new', (SELECT count(*) FROM k_metrics)
