SELECT f.product_id, f.date, f.current_price_date, f.count_sale, f.clean_count_sale,
       f.sum_sale_clean AS revenue, f.sum_sale_clean - f.cost_price_clean AS profit,
       CASE WHEN s.reprice_flag THEN 0.9::DOUBLE ELSE 0.3::DOUBLE END AS opacity
FROM fact f LEFT JOIN selected_all s
  ON s.product_code = f.product_code AND s.product_id = f.product_id
 AND s.current_price = f.current_price AND s.current_price_date = f.current_price_date
WHERE f.product_code = (SELECT product_code FROM busiest)
