WITH stays AS (SELECT DISTINCT mac_address, access_point, start_s, end_s FROM ($valid_sessions)),
trimmed AS (
    SELECT *, least(end_s, lead(start_s) OVER timeline) AS resolved_s
    FROM stays
    WINDOW timeline AS (PARTITION BY mac_address ORDER BY start_s, end_s, access_point)
)
SELECT
    mac_address, access_point,
    make_timestamp(start_s * 1000000) AS start_time,
    make_timestamp(end_s * 1000000) AS end_time,
    make_timestamp(resolved_s * 1000000) AS resolved_end,
    end_s - resolved_s AS trimmed_s
FROM trimmed
