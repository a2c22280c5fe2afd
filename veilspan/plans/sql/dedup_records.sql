SELECT
    record_id, c1, c2, c3, c4,
    (sum(copies) OVER (PARTITION BY record_id))::BIGINT AS n_rows,
    count(*) OVER (PARTITION BY record_id) AS n_versions
FROM (SELECT record_id, c1, c2, c3, c4, count(*) AS copies FROM encrypted_sessions GROUP BY ALL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY record_id ORDER BY c1 NULLS LAST, c2 NULLS LAST, c3 NULLS LAST, c4 NULLS LAST
)
