SELECT * FROM selected_all
