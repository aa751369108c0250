SELECT * FROM k_metrics
