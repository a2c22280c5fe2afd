WITH minutes AS (
    SELECT mac_address, unnest(range(first_minute, last_minute + 1)) AS minute
    FROM ($valid_sessions)
),
days AS (
    SELECT
        mac_address,
        DATE '2015-10-15' + (minute // 1440)::INT AS day,
        TIMESTAMP '2015-10-15' + to_minutes(min(minute)) AS first_seen,
        TIMESTAMP '2015-10-15' + to_minutes(max(minute)) AS last_seen,
        count(DISTINCT minute) AS n_minutes
    FROM minutes
    GROUP BY 1, 2
)
SELECT *, (day - lag(day) OVER (PARTITION BY mac_address ORDER BY day))::INT AS days_since_last
FROM days
