SELECT DISTINCT f.product_id, f.current_price_date FROM fact f
WHERE EXISTS (SELECT 1 FROM algorithms a
              WHERE a.product_id = f.product_id AND a.current_price_date = f.current_price_date
                AND a.algorithm_name IN ('Конкурентный', 'Ручной'))
