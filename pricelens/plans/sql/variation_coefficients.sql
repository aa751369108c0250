SELECT * FROM variation
