SELECT file_id, file_name, target,
       row_number() OVER (ORDER BY dropped_at, file_id) AS arrival_rank
FROM files
