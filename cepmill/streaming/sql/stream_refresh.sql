SELECT * FROM delivery_inserts
