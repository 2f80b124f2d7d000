SELECT DISTINCT title FROM titles
