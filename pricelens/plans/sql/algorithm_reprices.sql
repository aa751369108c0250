SELECT * FROM algorithms
