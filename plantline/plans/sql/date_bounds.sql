SELECT min(production_date) AS min_date, max(production_date) AS max_date, count(*) AS rows_held FROM production
