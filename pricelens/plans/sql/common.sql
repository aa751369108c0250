-- Shared definitions for the reference queries (DuckDB dialect), over views
-- named after the source tables. Each query file continues this WITH list.
WITH
current_lines AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY recorder_id, line_number
                                     ORDER BY recorded_at DESC) AS rn
        FROM sales_register) WHERE rn = 1
),
qualifying AS (
    SELECT * FROM current_lines
    WHERE period BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2024-02-01 00:00:00'
      AND quantity > 0
      AND counterparty_id IS NOT NULL
      AND counterparty_id <> '5d1c9e42-00b1-4fff-8000-0000000000fe'
      AND recorder_type = 'DocumentRef.РасходнаяНакладная'
),
legal_lines AS (
    SELECT q.*, coalesce(c.kind IN ('Организация', 'ЧастноеЛицо'), false) AS legal
    FROM qualifying q LEFT JOIN counterparty c ON q.counterparty_id = c.counterparty_id
),
normalized AS (
    SELECT recorder_id, line_number, product_id, period,
           CASE WHEN legal THEN 1.0 ELSE quantity END AS count_sale,
           CASE WHEN legal THEN sale / quantity ELSE sale END AS sum_sale,
           CASE WHEN legal THEN (sale - vat + discount / 1.2) / quantity
                ELSE sale - vat + discount / 1.2 END AS sum_sale_clean,
           CASE WHEN legal THEN cost_ex_vat / quantity ELSE cost_ex_vat END AS cost_price_clean
    FROM legal_lines
),
reprices AS (
    SELECT DISTINCT ON (product_id, current_price_date) * FROM price_change_coefficients
),
pairs AS (
    SELECT n.recorder_id, n.line_number, n.product_id, n.period,
           r.current_price_date, r.periodic,
           n.count_sale, n.sum_sale, n.sum_sale_clean, n.cost_price_clean
    FROM normalized n JOIN reprices r
      ON n.product_id = r.product_id
     AND n.period >= CAST(r.current_price_date - r.periodic AS TIMESTAMP)
     AND n.period <= CAST(r.current_price_date + (r.periodic + 1) AS TIMESTAMP)
),
daily_sums AS (
    SELECT product_id, CAST(period AS DATE) AS date, current_price_date,
           sum(count_sale) AS count_sale, sum(sum_sale) AS sum_sale,
           sum(sum_sale_clean) AS sum_sale_clean, sum(cost_price_clean) AS cost_price_clean
    FROM pairs GROUP BY ALL
),
daily AS (
    SELECT d.product_id, d.date, d.current_price_date, r.last_price_date, r.periodic,
           r.koef_change_sale, r.koef_change_revenue, r.koef_change_profit,
           r.koef_var_sale, r.koef_var_revenue, r.koef_var_profit,
           r.current_price, r.last_price, r.delta_price,
           d.count_sale, d.sum_sale, d.sum_sale_clean, d.cost_price_clean
    FROM daily_sums d JOIN reprices r USING (product_id, current_price_date)
),
fact AS (
    SELECT d.*, p.category_id, p.product_code, p.name,
           coalesce(d.count_sale, 0.01) / coalesce(w.week_seasonal_factor, 1.0) AS clean_count_sale,
           coalesce(d.sum_sale_clean, 0.01) / coalesce(w.week_seasonal_factor, 1.0) AS fact_revenue_clean,
           coalesce(d.sum_sale_clean - d.cost_price_clean, 0.01)
               / coalesce(w.week_seasonal_factor, 1.0) AS fact_profit_clean
    FROM daily d
    LEFT JOIN products p ON d.product_id = p.product_id
    LEFT JOIN weekly_seasonality w
      ON w.category_id = p.category_id AND w.week_number = weekofyear(d.date)
),
fact_coded AS (
    SELECT * FROM fact WHERE product_code IS NOT NULL
),
hierarchy AS (
    SELECT guid AS category_id, name_1 AS department_name, name_2, name_3, name_4,
           coalesce(name_4, name_3, name_2, name_1) AS category_name
    FROM category_dim
),
status AS (
    SELECT product_code, product_id,
           CASE assortment_status WHEN 'Базовый' THEN 'A' WHEN 'Дополнительный' THEN 'B'
                WHEN 'ИнтернетФедеральный' THEN 'C' WHEN 'ИнтернетРегиональный' THEN 'D' END
               AS class_product
    FROM products
    WHERE assortment_status IN ('Базовый', 'Дополнительный', 'ИнтернетФедеральный',
                                'ИнтернетРегиональный')
),
algorithms AS (
    SELECT CAST(CAST(f.date AS DATE) + 1 AS DATE) AS current_price_date, f.product_id,
           t.type_name AS algorithm_name, t.type_id AS algorithm_id
    FROM pricing_final f LEFT JOIN pricing_types t ON f.algorithm = t.type_id
),
slice AS (
    SELECT product_code, current_price_date,
           arg_min_null(koef_change_sale, product_id) AS koef_change_sale,
           arg_min_null(koef_change_revenue, product_id) AS koef_change_revenue,
           arg_min_null(koef_change_profit, product_id) AS koef_change_profit
    FROM fact_coded GROUP BY ALL
),
busiest AS (
    SELECT product_code FROM fact_coded GROUP BY product_code
    ORDER BY count(*) DESC, product_code LIMIT 1
),
status_first AS (
    SELECT product_code, arg_min_null(product_id, product_id) AS product_id,
           arg_min_null(class_product, product_id) AS class_product
    FROM status GROUP BY product_code
),
own_price AS (
    SELECT product_code, current_price_date, arg_min_null(current_price, product_id) AS own_price
    FROM fact_coded GROUP BY ALL
),
selected_all AS (
    SELECT t.product_code, t.current_price_date, true AS reprice_flag,
           s.product_id, s.class_product, o.own_price AS current_price
    FROM (SELECT DISTINCT product_code, current_price_date FROM fact_coded
          WHERE category_id IN (SELECT category_id FROM hierarchy)) t
    JOIN status_first s ON s.product_code = t.product_code
    JOIN own_price o ON o.product_code = t.product_code AND o.current_price_date = t.current_price_date
),
threshold_example AS (
    SELECT DISTINCT product_code, current_price_date, true AS reprice_flag, category_id
    FROM fact_coded
    WHERE koef_change_sale >= 10 AND NOT isnan(koef_change_sale)
      AND delta_price <= 0 AND NOT isnan(delta_price)
),
selected_example AS (
    SELECT s.* FROM selected_all s
    WHERE EXISTS (SELECT 1 FROM threshold_example t
                  WHERE t.product_code = s.product_code AND t.current_price_date = s.current_price_date
                    AND t.category_id IN (SELECT category_id FROM hierarchy))
),
variation AS (
    SELECT product_code, current_price_date,
           arg_min_null(koef_var_sale, product_id) AS koef_var_sale,
           arg_min_null(koef_var_revenue, product_id) AS koef_var_revenue,
           arg_min_null(koef_var_profit, product_id) AS koef_var_profit
    FROM fact_coded GROUP BY ALL
),
bins AS (
    SELECT k AS bin,
           CASE WHEN k = 0 THEN '-inf'::DOUBLE ELSE round(-80 + (k - 1) * 208 / 99, 2) END AS lo,
           CASE WHEN k = 100 THEN 'inf'::DOUBLE ELSE round(-80 + k * 208 / 99, 2) END AS hi
    FROM range(101) t(k)
),
test_moments AS (
    SELECT product_code, current_price_date, arg_min_null(delta_price, product_id) AS delta_price,
           count(CASE WHEN date < current_price_date THEN clean_count_sale END) AS sales_nb,
           avg(CASE WHEN date < current_price_date THEN clean_count_sale END) AS sales_mb,
           var_samp(CASE WHEN date < current_price_date THEN clean_count_sale END) AS sales_vb,
           count(CASE WHEN date >= current_price_date THEN clean_count_sale END) AS sales_na,
           avg(CASE WHEN date >= current_price_date THEN clean_count_sale END) AS sales_ma,
           var_samp(CASE WHEN date >= current_price_date THEN clean_count_sale END) AS sales_va,
           count(CASE WHEN date < current_price_date THEN fact_revenue_clean END) AS revenue_nb,
           avg(CASE WHEN date < current_price_date THEN fact_revenue_clean END) AS revenue_mb,
           var_samp(CASE WHEN date < current_price_date THEN fact_revenue_clean END) AS revenue_vb,
           count(CASE WHEN date >= current_price_date THEN fact_revenue_clean END) AS revenue_na,
           avg(CASE WHEN date >= current_price_date THEN fact_revenue_clean END) AS revenue_ma,
           var_samp(CASE WHEN date >= current_price_date THEN fact_revenue_clean END) AS revenue_va,
           count(CASE WHEN date < current_price_date THEN fact_profit_clean END) AS profit_nb,
           avg(CASE WHEN date < current_price_date THEN fact_profit_clean END) AS profit_mb,
           var_samp(CASE WHEN date < current_price_date THEN fact_profit_clean END) AS profit_vb,
           count(CASE WHEN date >= current_price_date THEN fact_profit_clean END) AS profit_na,
           avg(CASE WHEN date >= current_price_date THEN fact_profit_clean END) AS profit_ma,
           var_samp(CASE WHEN date >= current_price_date THEN fact_profit_clean END) AS profit_va
    FROM fact_coded GROUP BY product_code, current_price_date
),
test_long AS (
    SELECT product_code, current_price_date, delta_price, 'sales' AS metric, sales_nb AS nb, sales_mb AS mb,
           sales_vb AS vb, sales_na AS na, sales_ma AS ma, sales_va AS va FROM test_moments
    UNION ALL
    SELECT product_code, current_price_date, delta_price, 'revenue' AS metric, revenue_nb AS nb, revenue_mb AS mb,
           revenue_vb AS vb, revenue_na AS na, revenue_ma AS ma, revenue_va AS va FROM test_moments
    UNION ALL
    SELECT product_code, current_price_date, delta_price, 'profit' AS metric, profit_nb AS nb, profit_mb AS mb,
           profit_vb AS vb, profit_na AS na, profit_ma AS ma, profit_va AS va FROM test_moments
),
test_welch AS (
    SELECT *, vb / nb AS s1, va / na AS s2,
           nb >= 2 AND na >= 2 AND vb IS NOT NULL AND va IS NOT NULL AND vb / nb + va / na > 0 AS ok
    FROM test_long
),
test_stat AS (
    SELECT *,
           CASE WHEN ok THEN (ma - mb) / sqrt(s1 + s2) END AS t_stat,
           CASE WHEN ok THEN (s1 + s2) * (s1 + s2) / (s1 * s1 / (nb - 1) + s2 * s2 / (na - 1)) END AS welch_df
    FROM test_welch
),
-- Two-sided 5 % Student-t critical value: exact grid for 1 <= df < 2, Hill (1970) above.
hill_a AS (
    SELECT *, 1.0 / (welch_df - 0.5) AS ha FROM test_stat
),
hill_b AS (
    SELECT *, 48.0 / (ha * ha) AS hb FROM hill_a
),
hill_c AS (
    SELECT *, ((20700.0 * ha / hb - 98.0) * ha - 16.0) * ha + 96.36 AS hc0 FROM hill_b
),
hill_d AS (
    SELECT *, ((94.5 / (hb + hc0) - 3.0) / hb + 1.0) * sqrt(ha * pi() / 2) * welch_df AS hd FROM hill_c
),
hill_y AS (
    SELECT *, pow(hd * 0.05, 2.0 / welch_df) AS hy0,
           CASE WHEN welch_df < 5 THEN hc0 + 0.3 * (welch_df - 4.5) * (CAST(-1.959963984540054 AS DOUBLE) + 0.6)
                ELSE hc0 END AS hc1
    FROM hill_d
),
hill_z AS (
    SELECT *, (((0.05 * hd * CAST(-1.959963984540054 AS DOUBLE) - 5.0) * CAST(-1.959963984540054 AS DOUBLE) - 7.0) * CAST(-1.959963984540054 AS DOUBLE)
               - 2.0) * CAST(-1.959963984540054 AS DOUBLE) + hb + hc1 AS hc2
    FROM hill_y
),
test_crit AS (
    SELECT *,
           CASE WHEN welch_df IS NULL OR welch_df < 1 THEN NULL
                WHEN welch_df < 2 THEN
                    list_extract(grid, CAST(least(floor((welch_df - 1.0) / 0.01), 99) AS INTEGER) + 1)
                    + (list_extract(grid, CAST(least(floor((welch_df - 1.0) / 0.01), 99) AS INTEGER) + 2)
                       - list_extract(grid, CAST(least(floor((welch_df - 1.0) / 0.01), 99) AS INTEGER) + 1))
                      * ((welch_df - 1.0) / 0.01 - least(floor((welch_df - 1.0) / 0.01), 99))
                WHEN hy0 > 0.05 + ha THEN
                    sqrt(welch_df * (exp(ha * pow((((((0.4 * CAST(3.8414588206941254 AS DOUBLE) + 6.3) * CAST(3.8414588206941254 AS DOUBLE) + 36.0)
                        * CAST(3.8414588206941254 AS DOUBLE) + 94.5) / hc2 - CAST(3.8414588206941254 AS DOUBLE) - 3.0) / hb + 1.0)
                        * CAST(-1.959963984540054 AS DOUBLE), 2)) - 1.0))
                ELSE sqrt(welch_df * ((((1.0 / (((welch_df + 6.0) / (welch_df * hy0) - 0.089 * hd - 0.822)
                        * (welch_df + 2.0) * 3.0) + 0.5 / (welch_df + 4.0)) * hy0 - 1.0)
                        * (welch_df + 1.0) / (welch_df + 2.0) + 1.0 / hy0)))
           END AS t_crit
    FROM hill_z, (SELECT [{{T_CRITICAL_GRID}}]::DOUBLE[] AS grid) g
),
test_rows AS (
    SELECT product_code, current_price_date, metric, nb AS n_before, na AS n_after,
           mb AS mean_before, ma AS mean_after, t_stat, welch_df,
           coalesce(abs(t_stat) > t_crit, false) AS significant,
           CASE WHEN delta_price > 0 THEN 'up' WHEN delta_price < 0 THEN 'down' END AS direction,
           CASE WHEN coalesce(abs(t_stat) > t_crit, false) AND t_stat > 0 THEN 'positive'
                WHEN coalesce(abs(t_stat) > t_crit, false) AND t_stat < 0 THEN 'negative'
                ELSE 'unknown' END AS effect
    FROM test_crit
),
norm_base AS (
    SELECT product_code, current_price_date, 'sales' AS metric, clean_count_sale AS x FROM fact_coded
    UNION ALL
    SELECT product_code, current_price_date, 'revenue' AS metric, fact_revenue_clean AS x FROM fact_coded
    UNION ALL
    SELECT product_code, current_price_date, 'profit' AS metric, fact_profit_clean AS x FROM fact_coded
),
norm_mean AS (
    SELECT product_code, current_price_date, metric, avg(x) AS mu, count(x) AS n
    FROM norm_base GROUP BY ALL
),
norm_moments AS (
    SELECT b.product_code, b.current_price_date, b.metric, m.n,
           max(b.x) - min(b.x) > 1e-9 * greatest(abs(min(b.x)), abs(max(b.x))) AS varies,
           avg((b.x - m.mu) * (b.x - m.mu)) AS m2,
           avg((b.x - m.mu) * (b.x - m.mu) * (b.x - m.mu)) AS m3,
           avg((b.x - m.mu) * (b.x - m.mu) * (b.x - m.mu) * (b.x - m.mu)) AS m4
    FROM norm_base b JOIN norm_mean m USING (product_code, current_price_date, metric)
    GROUP BY b.product_code, b.current_price_date, b.metric, m.n
),
norm_ranked AS (
    SELECT product_code, current_price_date, metric, x, row_number() OVER (w ORDER BY x) AS i, count(*) OVER w AS n,
           avg(x) OVER w AS mu, stddev_samp(x) OVER w AS sd
    FROM norm_base WHERE x IS NOT NULL
    WINDOW w AS (PARTITION BY product_code, current_price_date, metric)
),
norm_scaled AS (
    SELECT *, (x - mu) / sd AS z, 1 / (1 + abs((x - mu) / sd) / sqrt(8)) AS t FROM norm_ranked
    JOIN (SELECT product_code, current_price_date, metric FROM norm_moments WHERE varies) USING (product_code, current_price_date, metric)
    WHERE n >= 8
),
norm_tails AS (
    -- Logarithm of the normal tail beyond |z|.
    SELECT *, ln(t / 2) - 4 * pow(1 / t - 1, 2) - 1.26551223 + t * (1.00002368 + t * (0.37409196 + t * (0.09678418
               + t * (-0.18628806 + t * (0.27886807 + t * (-1.13520398 + t * (1.48851587 + t * (-0.82215223
               + t * 0.17087277)))))))) AS tail
    FROM norm_scaled
),
norm_ad AS (
    SELECT product_code, current_price_date, metric,
           (-n - sum((2 * i - 1) * CASE WHEN z < 0 THEN tail ELSE ln(1 - exp(tail)) END
                     + (2 * (n - i) + 1) * CASE WHEN z < 0 THEN ln(1 - exp(tail)) ELSE tail END) / n)
           * (1 + 0.75 / n + 2.25 / (n * n)) AS ad_statistic
    FROM norm_tails GROUP BY product_code, current_price_date, metric, n
),
norm_rows AS (
    SELECT product_code, current_price_date, metric, m.n,
           CASE WHEN varies THEN m3 / pow(m2, 1.5) END AS skewness,
           CASE WHEN varies THEN m4 / (m2 * m2) - 3 END AS excess_kurtosis, a.ad_statistic,
           CASE WHEN a.ad_statistic > 150 THEN 0
                WHEN a.ad_statistic >= 0.6 THEN exp(1.2937 - 5.709 * a.ad_statistic + 0.0186 * pow(a.ad_statistic, 2))
                WHEN a.ad_statistic >= 0.34 THEN exp(0.9177 - 4.279 * a.ad_statistic - 1.38 * pow(a.ad_statistic, 2))
                WHEN a.ad_statistic >= 0.2 THEN 1 - exp(-8.318 + 42.796 * a.ad_statistic - 59.938 * pow(a.ad_statistic, 2))
                ELSE 1 - exp(-13.436 + 101.14 * a.ad_statistic - 223.73 * pow(a.ad_statistic, 2)) END AS ad_p_value
    FROM norm_moments m LEFT JOIN norm_ad a USING (product_code, current_price_date, metric)
),
norm_flags AS (
    SELECT *, CASE WHEN n >= 3 AND skewness IS NULL THEN false WHEN n >= 8 THEN ad_p_value >= 0.05 END AS is_normal FROM norm_rows
),
test_verdicts AS (
    SELECT t.product_code, t.current_price_date, t.metric,
           CASE t.direction WHEN 'up' THEN '👍' WHEN 'down' THEN '👎' ELSE '' END
           || CASE t.effect WHEN 'positive' THEN '✅' WHEN 'negative' THEN '❌' ELSE '❔' END AS conclusion,
           nf.is_normal
    FROM test_rows t JOIN norm_flags nf USING (product_code, current_price_date, metric)
),
test_results AS (
    SELECT product_code, current_price_date,
           max(CASE WHEN metric = 'sales' THEN conclusion END) AS tt_string_conclusion_sales,
           max(CASE WHEN metric = 'profit' THEN conclusion END) AS tt_string_conclusion_profit,
           max(CASE WHEN metric = 'revenue' THEN conclusion END) AS tt_string_conclusion_revenue,
           bool_or(CASE WHEN metric = 'sales' THEN is_normal END) AS norm_usage_sales,
           bool_or(CASE WHEN metric = 'profit' THEN is_normal END) AS norm_usage_profit,
           bool_or(CASE WHEN metric = 'revenue' THEN is_normal END) AS norm_usage_revenue
    FROM test_verdicts GROUP BY product_code, current_price_date
),
rolled AS (
    SELECT product_code, product_id, date, current_price_date, current_price, last_price,
           clean_count_sale, fact_revenue_clean, fact_profit_clean,
           CASE WHEN count(*) OVER w = 3 THEN avg(clean_count_sale) OVER w END AS clean_count_sale_mean,
           CASE WHEN count(*) OVER w = 3 THEN avg(fact_revenue_clean) OVER w END AS fact_revenue_clean_mean,
           CASE WHEN count(*) OVER w = 3 THEN avg(fact_profit_clean) OVER w END AS fact_profit_clean_mean
    FROM fact
    WINDOW w AS (PARTITION BY product_id, current_price_date ORDER BY date
                 ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
rolled_stats AS (
    SELECT *,
           avg(CASE WHEN date < current_price_date THEN clean_count_sale_mean END) OVER s AS sb,
           avg(CASE WHEN date >= current_price_date THEN clean_count_sale_mean END) OVER s AS sa,
           stddev_samp(clean_count_sale_mean) OVER s AS ssd, avg(clean_count_sale_mean) OVER s AS smu,
           avg(CASE WHEN date < current_price_date THEN fact_revenue_clean_mean END) OVER s AS rb,
           avg(CASE WHEN date >= current_price_date THEN fact_revenue_clean_mean END) OVER s AS ra,
           stddev_samp(fact_revenue_clean_mean) OVER s AS rsd, avg(fact_revenue_clean_mean) OVER s AS rmu,
           avg(CASE WHEN date < current_price_date THEN fact_profit_clean_mean END) OVER s AS pb,
           avg(CASE WHEN date >= current_price_date THEN fact_profit_clean_mean END) OVER s AS pa,
           stddev_samp(fact_profit_clean_mean) OVER s AS psd, avg(fact_profit_clean_mean) OVER s AS pmu
    FROM rolled
    WINDOW s AS (PARTITION BY product_id, current_price_date)
),
k_metrics AS (
    SELECT product_code, product_id, date, current_price_date, current_price, last_price,
           CASE WHEN sa IS NOT NULL AND sb IS NOT NULL AND sb <> 0
                THEN round(100.0 * (sa - sb) / abs(sb), 2) END AS koef_change_sale,
           CASE WHEN ra IS NOT NULL AND rb IS NOT NULL AND rb <> 0
                THEN round(100.0 * (ra - rb) / abs(rb), 2) END AS koef_change_revenue,
           CASE WHEN pa IS NOT NULL AND pb IS NOT NULL AND pb <> 0
                THEN round(100.0 * (pa - pb) / abs(pb), 2) END AS koef_change_profit,
           CASE WHEN smu <> 0 THEN round(ssd / abs(smu), 4) END AS koef_var_sale,
           CASE WHEN rmu <> 0 THEN round(rsd / abs(rmu), 4) END AS koef_var_revenue,
           CASE WHEN pmu <> 0 THEN round(psd / abs(pmu), 4) END AS koef_var_profit,
           clean_count_sale, clean_count_sale_mean, fact_revenue_clean, fact_revenue_clean_mean,
           fact_profit_clean, fact_profit_clean_mean
    FROM rolled_stats
)
