SELECT * FROM hierarchy
