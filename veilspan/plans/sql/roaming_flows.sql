WITH stays AS (SELECT DISTINCT mac_address, access_point, start_s, end_s FROM ($valid_sessions)),
steps AS (
    SELECT
        mac_address, end_s, access_point AS from_ap,
        lead(access_point) OVER timeline AS to_ap,
        lead(start_s) OVER timeline AS arrival_s
    FROM stays
    WINDOW timeline AS (PARTITION BY mac_address ORDER BY start_s, end_s, access_point)
)
SELECT
    from_ap, to_ap,
    count(*) AS n_moves,
    count(DISTINCT mac_address) AS n_devices,
    count(*) / sum(count(*)) OVER (PARTITION BY from_ap) AS share
FROM steps
WHERE from_ap != to_ap AND arrival_s <= end_s + 600
GROUP BY from_ap, to_ap
