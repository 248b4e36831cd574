WITH p AS (
  SELECT response_id, http_status, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS v
  FROM user_pages),
t AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_type(v) = 'OBJECT' THEN v END AS o FROM p),
k AS (
  SELECT *, json_type(o, '$.users') AS ut,
         coalesce(http_status = 200 AND json_type(o, '$.users') = 'ARRAY', false) AS accepted FROM t)
SELECT response_id, http_status,
  CASE WHEN http_status <> 200 THEN 'http_error'
       WHEN body IS NULL THEN 'no_body'
       WHEN o IS NULL THEN 'bad_json'
       WHEN ut IS NULL OR ut = 'NULL' THEN 'no_users'
       WHEN ut <> 'ARRAY' THEN 'bad_users'
       WHEN json_array_length(o, '$.users') = 0 THEN 'empty' ELSE 'ok' END AS reason,
  accepted,
  CASE WHEN accepted THEN CAST(json_array_length(o, '$.users') AS BIGINT) END AS n_users,
  CASE WHEN accepted THEN CAST((SELECT count(*) FROM unnest(range(CAST(json_array_length(o, '$.users') AS BIGINT))) AS r(i)
                               WHERE coalesce(json_type(o, '$.users[' || i || '].id'), 'X') NOT IN ('BIGINT', 'UBIGINT')) AS BIGINT) END AS n_null_ids
FROM k
