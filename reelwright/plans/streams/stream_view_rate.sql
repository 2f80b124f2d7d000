SELECT * FROM {{viewing_totals}}
