, lim AS (
    SELECT min(CASE WHEN NOT isnan(koef_change_sale) THEN koef_change_sale END) AS s_min,
           max(CASE WHEN NOT isnan(koef_change_sale) THEN koef_change_sale END) AS s_max,
           min(CASE WHEN NOT isnan(koef_change_profit) THEN koef_change_profit END) AS p_min,
           max(CASE WHEN NOT isnan(koef_change_profit) THEN koef_change_profit END) AS p_max,
           min(CASE WHEN NOT isnan(koef_change_revenue) THEN koef_change_revenue END) AS r_min,
           max(CASE WHEN NOT isnan(koef_change_revenue) THEN koef_change_revenue END) AS r_max
    FROM fact
)
SELECT 'koef_change_sale' AS coefficient, 'Коэффициент изменения продаж ("КПРОД")' AS label,
       s_min AS min_value, s_max AS max_value FROM lim
UNION ALL SELECT 'koef_change_profit', 'Коэффициент изменения прибыли ("КПРИБ")', p_min, p_max FROM lim
UNION ALL SELECT 'koef_change_revenue', 'Коэффициент изменения оборота ("КОБ")', r_min, r_max FROM lim
