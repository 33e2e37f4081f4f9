payload_shapes AS (
  SELECT payload_id, kind, received_at, body,
         CASE WHEN json_valid(body) THEN json_type(body::JSON) END AS t
  FROM json_payloads),
payload_elements AS (
  SELECT p.payload_id, p.kind, p.received_at, u.e, u.pos::INTEGER AS position
  FROM payload_shapes p,
       LATERAL (SELECT unnest(CASE WHEN p.t = 'ARRAY' THEN json_extract(p.body, '$[*]')
                                   ELSE [p.body::JSON] END) AS e,
                       generate_subscripts(CASE WHEN p.t = 'ARRAY' THEN json_extract(p.body, '$[*]')
                                                ELSE [p.body::JSON] END, 1) AS pos) u
  WHERE p.t IN ('ARRAY', 'OBJECT')),
payload_checks AS (
  SELECT payload_id, kind, received_at, position,
         json_extract_string(e, '$.name') AS name,
         CASE WHEN kind = 'person' THEN TRY_CAST(json_extract_string(e, '$.age') AS BIGINT)
              ELSE TRY_CAST(json_extract_string(e, '$.population') AS BIGINT) END AS value,
         coalesce(json_type(e) = 'OBJECT', false)
         AND coalesce(json_type(e, '$.name') = 'VARCHAR', false)
         AND CASE WHEN kind = 'person'
                  THEN coalesce(json_type(e, '$.age') IN ('BIGINT', 'UBIGINT'), false)
                       AND TRY_CAST(json_extract_string(e, '$.age') AS BIGINT)
                           BETWEEN -2147483648 AND 2147483647
                  ELSE coalesce(json_type(e, '$.population') IN ('BIGINT', 'UBIGINT'), false)
                       AND TRY_CAST(json_extract_string(e, '$.population') AS BIGINT) IS NOT NULL
             END AS ok
  FROM payload_elements),
lenient AS (
  SELECT payload_id, position, kind, name, value, (epoch_us(received_at) // 1000) AS created
  FROM payload_checks WHERE ok)
