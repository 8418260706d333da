SELECT f.file_id, f.file_name, f.target,
       count(c.line_no) AS lines_read,
       CASE WHEN f.target = 'production' THEN (SELECT count(*) FROM production p WHERE p.file_id = f.file_id)
            ELSE count(c.line_no) FILTER (WHERE c.reason IS NULL) END AS inserted,
       count(c.line_no) FILTER (WHERE c.reason IS NULL)
         - CASE WHEN f.target = 'production' THEN (SELECT count(*) FROM production p WHERE p.file_id = f.file_id)
                ELSE count(c.line_no) FILTER (WHERE c.reason IS NULL) END AS duplicate,
       count(c.line_no) FILTER (WHERE c.reason IS NOT NULL) AS rejected
FROM files f LEFT JOIN checked c ON c.file_id = f.file_id
WHERE f.target IN ('production', 'delivery')
GROUP BY f.file_id, f.file_name, f.target
