SELECT recorder_id, line_number, recorder_type, period, product_id, counterparty_id, quantity, sale, vat,
       discount, cost_ex_vat, recorded_at
FROM current_lines
