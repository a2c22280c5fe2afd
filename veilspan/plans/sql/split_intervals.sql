WITH valid AS ($valid_sessions),
borders AS (
    SELECT *, first_minute // 64 + 1 AS a, (last_minute + 63) // 64 - 1 AS b FROM valid
)
SELECT record_id, 1 AS piece_no, first_minute, if(a > b, last_minute, 64 * a) AS last_minute
FROM borders
UNION ALL
SELECT record_id, (i - a + 2)::INT, 64 * i + 1, 64 * i + 64
FROM (SELECT *, unnest(range(a, b)) AS i FROM borders)
UNION ALL
SELECT record_id, (b - a + 2)::INT, 64 * b, last_minute FROM borders WHERE a <= b
