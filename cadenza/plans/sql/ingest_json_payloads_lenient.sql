-- uses: payloads
SELECT payload_id, position, kind, name, value, created FROM lenient
