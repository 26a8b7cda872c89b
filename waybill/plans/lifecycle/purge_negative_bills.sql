SELECT * FROM maintenance WHERE cost IS NULL OR cost >= 0
