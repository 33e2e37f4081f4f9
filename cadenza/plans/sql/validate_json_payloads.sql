-- uses: payloads
SELECT payload_id, position, kind, name, value FROM payload_checks
WHERE payload_id NOT IN (SELECT payload_id FROM payload_checks WHERE NOT ok)
