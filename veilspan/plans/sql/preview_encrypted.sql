SELECT record_id, c1, c2, c3, c4
FROM encrypted_sessions
ORDER BY record_id, c1 NULLS LAST, c2 NULLS LAST, c3 NULLS LAST, c4 NULLS LAST
LIMIT 2
