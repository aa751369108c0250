SELECT f.product_id, f.product_code, f.date, f.current_price_date, f.current_price, f.count_sale,
       f.sum_sale_clean, f.cost_price_clean, f.clean_count_sale, s.reprice_flag
FROM fact f LEFT JOIN selected_all s
  ON s.product_code = f.product_code AND s.product_id = f.product_id
 AND s.current_price = f.current_price AND s.current_price_date = f.current_price_date
WHERE f.product_code = (SELECT product_code FROM busiest)
