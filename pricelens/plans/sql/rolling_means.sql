SELECT product_id, date, current_price_date, clean_count_sale_mean, fact_revenue_clean_mean,
       fact_profit_clean_mean
FROM rolled
