SELECT
    (SELECT coalesce(max(record_id), 0) FROM encrypted_sessions) + row_number() OVER (
        ORDER BY record_id, association_time NULLS LAST, mac_address NULLS LAST,
            access_point NULLS LAST, duration_s NULLS LAST
    ) AS new_id,
    record_id,
    make_timestamp(epoch_us(association_time)) AS association_time,
    mac_address,
    access_point,
    duration_s
FROM wifi_sessions
