SELECT *, (start_s - 1444867200) // 60 AS first_minute, (end_s - 1444867200) // 60 AS last_minute
FROM (
    SELECT
        record_id, mac_address, access_point,
        epoch_us(association_time) // 1000000 AS start_s,
        epoch_us(association_time) // 1000000 + least(duration_s, 8640000) AS end_s
    FROM wifi_sessions
    WHERE mac_address != '' AND access_point != '' AND duration_s >= 0
        AND NOT contains(mac_address || access_point, '{')
)
WHERE start_s >= 1444867200 AND end_s < 1444867200 + 8640000
