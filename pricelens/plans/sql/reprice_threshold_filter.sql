SELECT * FROM threshold_example
