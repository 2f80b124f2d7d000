-- The row that was loaded first for each id.
SELECT * FROM titles QUALIFY row_no = min(row_no) OVER (PARTITION BY id)
