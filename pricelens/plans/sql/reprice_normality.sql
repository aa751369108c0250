SELECT product_code, current_price_date, metric, n, skewness, excess_kurtosis, ad_statistic, ad_p_value, is_normal
FROM norm_flags
