SELECT * FROM titles
