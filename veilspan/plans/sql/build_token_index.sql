SELECT token, record_id, count(*) AS n_entries FROM ($stored_tokens) GROUP BY token, record_id
