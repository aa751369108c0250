SELECT min(current_price) AS min_price, max(current_price) AS max_price FROM fact
