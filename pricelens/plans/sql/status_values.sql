SELECT class_product, CAST(row_number() OVER (ORDER BY class_product) AS INTEGER) AS rank, products
FROM (SELECT class_product, count(*) AS products FROM status GROUP BY class_product) x
