SELECT * FROM (
    SELECT recorder_id, line_number, period, product_id,
           CASE WHEN NOT (period BETWEEN TIMESTAMP '2023-01-01 00:00:00'
                                     AND TIMESTAMP '2024-02-01 00:00:00') THEN 'period_out_of_range'
                WHEN NOT (quantity > 0) THEN 'quantity_not_positive'
                WHEN counterparty_id IS NULL THEN 'no_counterparty'
                WHEN counterparty_id = '5d1c9e42-00b1-4fff-8000-0000000000fe' THEN 'own_company'
                WHEN recorder_type <> 'DocumentRef.РасходнаяНакладная' THEN 'other_document_type'
           END AS reason
    FROM current_lines) x
WHERE reason IS NOT NULL
