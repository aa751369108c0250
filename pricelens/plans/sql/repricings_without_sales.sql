SELECT r.product_id, r.current_price_date, r.periodic, r.current_price
FROM reprices r
WHERE NOT EXISTS (SELECT 1 FROM daily d
                  WHERE d.product_id = r.product_id AND d.current_price_date = r.current_price_date)
