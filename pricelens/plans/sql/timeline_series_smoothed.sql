SELECT product_id, date, current_price_date, clean_count_sale, clean_count_sale_mean,
       fact_revenue_clean, fact_revenue_clean_mean, fact_profit_clean, fact_profit_clean_mean
FROM k_metrics WHERE product_code = (SELECT product_code FROM busiest)
