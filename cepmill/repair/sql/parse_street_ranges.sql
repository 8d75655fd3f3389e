SELECT * FROM number_ranges
