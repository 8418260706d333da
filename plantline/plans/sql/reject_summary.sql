SELECT target, reason, count(*) AS lines, count(DISTINCT file_id) AS files,
       min(dropped_at) AS first_dropped_at, max(dropped_at) AS last_dropped_at
FROM checked WHERE reason IS NOT NULL GROUP BY target, reason
