SELECT product_id, CAST(period AS DATE) AS date, count(*) AS lines, sum(count_sale) AS count_sale,
       sum(sum_sale) AS sum_sale, sum(sum_sale_clean) AS sum_sale_clean,
       sum(cost_price_clean) AS cost_price_clean
FROM normalized GROUP BY ALL
