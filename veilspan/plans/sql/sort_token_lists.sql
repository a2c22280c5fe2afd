SELECT record_id, c1, c2, in_order AS c3, c4, coalesce(in_order != as_stored, false) AS reordered
FROM (
    SELECT
        record_id, c1, c2, c3 AS as_stored, c4,
        array_to_string(list_sort(string_split(c3, ';')), ';') AS in_order
    FROM encrypted_sessions
)
