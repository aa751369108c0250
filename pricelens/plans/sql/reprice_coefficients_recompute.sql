, per AS (
    SELECT product_id, current_price_date, count(*) AS sale_days,
           avg(CASE WHEN date < current_price_date THEN count_sale END) AS s_b,
           avg(CASE WHEN date >= current_price_date THEN count_sale END) AS s_a,
           stddev_samp(count_sale) AS s_sd, avg(count_sale) AS s_mu,
           avg(CASE WHEN date < current_price_date THEN sum_sale_clean END) AS r_b,
           avg(CASE WHEN date >= current_price_date THEN sum_sale_clean END) AS r_a,
           stddev_samp(sum_sale_clean) AS r_sd, avg(sum_sale_clean) AS r_mu,
           avg(CASE WHEN date < current_price_date THEN sum_sale_clean - cost_price_clean END) AS p_b,
           avg(CASE WHEN date >= current_price_date THEN sum_sale_clean - cost_price_clean END) AS p_a,
           stddev_samp(sum_sale_clean - cost_price_clean) AS p_sd,
           avg(sum_sale_clean - cost_price_clean) AS p_mu,
           max(koef_change_sale) AS st_s, max(koef_var_sale) AS sv_s,
           max(koef_change_revenue) AS st_r, max(koef_var_revenue) AS sv_r,
           max(koef_change_profit) AS st_p, max(koef_var_profit) AS sv_p
    FROM fact GROUP BY product_id, current_price_date
),
calc AS (
    SELECT *,
           CASE WHEN s_a IS NOT NULL AND s_b IS NOT NULL AND s_b <> 0 THEN round(100.0 * (s_a - s_b) / abs(s_b), 2) ELSE 0.0 END AS cs,
           CASE WHEN r_a IS NOT NULL AND r_b IS NOT NULL AND r_b <> 0 THEN round(100.0 * (r_a - r_b) / abs(r_b), 2) ELSE 0.0 END AS cr,
           CASE WHEN p_a IS NOT NULL AND p_b IS NOT NULL AND p_b <> 0 THEN round(100.0 * (p_a - p_b) / abs(p_b), 2) ELSE 0.0 END AS cp
    FROM per
)
SELECT product_id, current_price_date, sale_days,
       cs AS koef_change_sale, st_s AS stored_koef_change_sale, cs - st_s AS diff_koef_change_sale,
       CASE WHEN s_mu <> 0 THEN round(s_sd / abs(s_mu), 4) END AS koef_var_sale, sv_s AS stored_koef_var_sale,
       cr AS koef_change_revenue, st_r AS stored_koef_change_revenue, cr - st_r AS diff_koef_change_revenue,
       CASE WHEN r_mu <> 0 THEN round(r_sd / abs(r_mu), 4) END AS koef_var_revenue, sv_r AS stored_koef_var_revenue,
       cp AS koef_change_profit, st_p AS stored_koef_change_profit, cp - st_p AS diff_koef_change_profit,
       CASE WHEN p_mu <> 0 THEN round(p_sd / abs(p_mu), 4) END AS koef_var_profit, sv_p AS stored_koef_var_profit
FROM calc
