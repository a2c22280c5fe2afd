SELECT previous + 1 AS first_missing, id - 1 AS last_missing, id - previous - 1 AS n_missing
FROM (
    SELECT record_id AS id, lag(record_id) OVER (ORDER BY record_id) AS previous
    FROM encrypted_sessions
)
WHERE id - previous > 1
