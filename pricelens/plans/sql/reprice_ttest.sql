SELECT * FROM test_rows
