SELECT * FROM status
