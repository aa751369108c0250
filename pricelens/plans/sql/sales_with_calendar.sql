SELECT f.product_id, f.date, f.current_price_date, f.product_code, f.category_id,
       f.clean_count_sale, f.fact_revenue_clean, f.fact_profit_clean,
       CASE WHEN f.date BETWEEN DATE '2023-01-01' AND DATE '2024-01-01'
            THEN CAST(isodow(f.date) - 1 AS INTEGER) END AS week_day,
       h.department_name, h.name_2, h.name_3, h.name_4, h.category_name
FROM fact f LEFT JOIN hierarchy h ON f.category_id = h.category_id
