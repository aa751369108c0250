SELECT CAST(d AS DATE) AS date, CAST(isodow(d) - 1 AS INTEGER) AS week_day
FROM range(DATE '2023-01-01', DATE '2024-01-02', INTERVAL 1 DAY) t(d)
