SELECT * EXCLUDE (latest_week) FROM {{viewing_totals}}
