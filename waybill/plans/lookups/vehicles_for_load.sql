SELECT * FROM vehicles WHERE status = 'Active' AND capacity >= 10000
