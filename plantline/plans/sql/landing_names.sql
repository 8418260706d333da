SELECT file_id, file_name,
       CASE WHEN k = 1 THEN stamped || suffix ELSE stamped || '_' || k || suffix END AS landing_name
FROM (
  SELECT *, row_number() OVER (PARTITION BY stamped || suffix ORDER BY dropped_at, file_id) AS k
  FROM (
    SELECT file_id, file_name, dropped_at,
           CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '^(.*)\.[^.]*$', 1) ELSE file_name END
             || '_' || strftime(dropped_at, '%Y%m%d_%H%M%S') AS stamped,
           CASE WHEN contains(file_name, '.') THEN regexp_extract(file_name, '(\.[^.]*)$', 1) ELSE '' END AS suffix
    FROM files WHERE target IN ('production', 'delivery')
  )
)
