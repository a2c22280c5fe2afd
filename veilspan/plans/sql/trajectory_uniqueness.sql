WITH stays AS (SELECT DISTINCT mac_address, access_point, start_s, end_s FROM ($valid_sessions)),
ranked AS (
    SELECT mac_address, list(access_point ORDER BY seconds DESC, access_point) AS places
    FROM (SELECT mac_address, access_point, sum(end_s - start_s) AS seconds FROM stays GROUP BY ALL)
    GROUP BY mac_address
)
SELECT
    mac_address,
    places[1] AS first_place,
    places[2] AS second_place,
    count(*) OVER (PARTITION BY places[1]) AS n_alike_first,
    count(*) OVER (PARTITION BY places[1], places[2]) AS n_alike_both
FROM ranked
