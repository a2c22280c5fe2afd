SELECT * FROM (
    SELECT record_id, split_part(unnest(string_split(c3, ';')), ',', 1) AS token
    FROM encrypted_sessions
)
WHERE token != ''
