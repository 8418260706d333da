SELECT greatest(max(production_date) - INTERVAL 7 DAY, min(production_date))::DATE AS period_start,
       max(production_date) AS period_end
FROM production
