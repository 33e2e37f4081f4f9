-- uses: payloads
SELECT kind, name,
       row_number() OVER (PARTITION BY kind, name
                          ORDER BY created DESC, payload_id DESC, position)::INTEGER AS rank,
       payload_id, position, value, created
FROM lenient
