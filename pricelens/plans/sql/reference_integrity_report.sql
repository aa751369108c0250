SELECT 'register_unknown_product' AS "check",
       (SELECT count(*) FROM current_lines c
        WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id)) AS rows
UNION ALL SELECT 'register_unknown_counterparty',
       (SELECT count(*) FROM current_lines c WHERE c.counterparty_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM counterparty k WHERE k.counterparty_id = c.counterparty_id))
UNION ALL SELECT 'product_unknown_category',
       (SELECT count(*) FROM products p WHERE p.category_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM category_dim d WHERE d.guid = p.category_id))
UNION ALL SELECT 'reprice_unknown_product',
       (SELECT count(*) FROM reprices r
        WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id))
UNION ALL SELECT 'decision_unknown_algorithm',
       (SELECT count(*) FROM pricing_final f WHERE f.algorithm IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM pricing_types t WHERE t.type_id = f.algorithm))
UNION ALL SELECT 'seasonality_unknown_category',
       (SELECT count(*) FROM weekly_seasonality w
        WHERE NOT EXISTS (SELECT 1 FROM category_dim d WHERE d.guid = w.category_id))
