WITH hours AS (
    SELECT building, mac_address, unnest(range(first_minute // 60, last_minute // 60 + 1)) AS hour
    FROM ($valid_sessions) JOIN access_points USING (access_point)
    WHERE building IS NOT NULL
),
occupancy AS (SELECT building, hour, count(DISTINCT mac_address) AS people FROM hours GROUP BY ALL)
SELECT
    seen.building,
    TIMESTAMP '2015-10-15' + to_hours(seen.hour) AS hour_start,
    seen.people,
    coalesce(max(past.people), 0) AS baseline
FROM occupancy AS seen
LEFT JOIN occupancy AS past
    ON past.building = seen.building AND past.hour % 24 = seen.hour % 24
    AND past.hour BETWEEN seen.hour - 168 AND seen.hour - 24
WHERE seen.hour >= 168 AND seen.people >= 5
GROUP BY seen.building, seen.hour, seen.people
HAVING seen.people > 2 * baseline
