SELECT date_text, parsed FROM dates
WHERE date_text IN (SELECT date FROM production_log UNION SELECT date FROM delivery_log)
