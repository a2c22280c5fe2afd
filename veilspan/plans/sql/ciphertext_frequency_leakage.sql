WITH cells AS (
    SELECT 'c1' AS field, c1 AS value FROM encrypted_sessions
    UNION ALL SELECT 'c2', c2 FROM encrypted_sessions
    UNION ALL SELECT 'c4', c4 FROM encrypted_sessions
    UNION ALL SELECT 'c4_start', left(c4, 21) FROM encrypted_sessions
    UNION ALL SELECT 'token', token FROM ($stored_tokens)
),
counts AS (
    SELECT field, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY field) AS share
    FROM cells
    WHERE value IS NOT NULL
    GROUP BY field, value
)
SELECT
    field,
    coalesce(sum(n), 0)::BIGINT AS n_values,
    count(n) AS n_distinct,
    count(*) FILTER (n = 1) AS n_once,
    coalesce(max(n), 0) AS top_count,
    coalesce(fsum(-share * log2(share)), 0) AS entropy_bits
FROM (SELECT unnest(['c1', 'c2', 'c4', 'c4_start', 'token']) AS field)
LEFT JOIN counts USING (field)
GROUP BY field
