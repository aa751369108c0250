SELECT count_if(koef_change_sale = 0) AS sale_zero,
       count_if(koef_change_revenue = 0) AS revenue_zero,
       count_if(koef_change_profit = 0) AS profit_zero,
       count_if(koef_change_sale = 0 AND coalesce(koef_change_revenue <> 0, true)
                AND coalesce(koef_change_profit <> 0, true)) AS sale_zero_only,
       count_if(koef_change_revenue = 0 AND coalesce(koef_change_sale <> 0, true)
                AND coalesce(koef_change_profit <> 0, true)) AS revenue_zero_only,
       count_if(koef_change_profit = 0 AND coalesce(koef_change_sale <> 0, true)
                AND coalesce(koef_change_revenue <> 0, true)) AS profit_zero_only,
       count(*) AS all_reprices_count,
       count_if(koef_change_sale = 0 AND koef_change_revenue = 0 AND koef_change_profit = 0) AS all_zero,
       CASE WHEN count(*) > 0 THEN round(100.0 * count_if(koef_change_sale = 0 AND koef_change_revenue = 0
                                                         AND koef_change_profit = 0) / count(*), 2) END
           AS all_zero_pct
FROM slice
