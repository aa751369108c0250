SELECT * FROM test_results
