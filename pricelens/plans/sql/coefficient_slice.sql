SELECT * FROM slice
