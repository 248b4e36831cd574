WITH r AS (
  SELECT response_id, fetched_at, body FROM user_pages
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.users') = 'ARRAY'),
u AS (SELECT response_id, fetched_at, body, unnest(range(CAST(json_array_length(body, '$.users') AS BIGINT))) AS position FROM r),
e AS (SELECT response_id, fetched_at, position, json_extract(body, '$.users[' || position || ']') AS j FROM u),
flat AS (SELECT response_id, fetched_at, CAST(position AS INTEGER) AS position,
  CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.id') AS BIGINT) END AS id,
  CASE WHEN json_type(j, '$.firstName') = 'VARCHAR' THEN json_extract_string(j, '$.firstName') END AS primeiro_nome,
  CASE WHEN json_type(j, '$.lastName') = 'VARCHAR' THEN json_extract_string(j, '$.lastName') END AS sobrenome,
  CASE WHEN json_type(j, '$.age') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.age') AS BIGINT) END AS idade,
  CASE WHEN json_type(j, '$.email') = 'VARCHAR' THEN json_extract_string(j, '$.email') END AS email,
  CASE WHEN json_type(j, '$.username') = 'VARCHAR' THEN json_extract_string(j, '$.username') END AS username,
  CASE WHEN json_type(j, '$.address.city') = 'VARCHAR' THEN json_extract_string(j, '$.address.city') END AS cidade,
  CASE WHEN json_type(j, '$.address.state') = 'VARCHAR' THEN json_extract_string(j, '$.address.state') END AS estado,
  CASE WHEN json_type(j, '$.address.stateCode') = 'VARCHAR' THEN json_extract_string(j, '$.address.stateCode') END AS UF,
  CASE WHEN json_type(j, '$.address.country') = 'VARCHAR' THEN json_extract_string(j, '$.address.country') END AS pais,
  CASE WHEN json_type(j, '$.university') = 'VARCHAR' THEN json_extract_string(j, '$.university') END AS universidade,
  CASE WHEN json_type(j, '$.company.name') = 'VARCHAR' THEN json_extract_string(j, '$.company.name') END AS empresa,
  CASE WHEN json_type(j, '$.company.department') = 'VARCHAR' THEN json_extract_string(j, '$.company.department') END AS setor,
  CASE WHEN json_type(j, '$.company.title') = 'VARCHAR' THEN json_extract_string(j, '$.company.title') END AS cargo,
  CASE WHEN json_type(j, '$.company.address.state') = 'VARCHAR' THEN json_extract_string(j, '$.company.address.state') END AS estado_empresa,
  CASE WHEN json_type(j, '$.bank.cardType') = 'VARCHAR' THEN json_extract_string(j, '$.bank.cardType') END AS cartao,
  CASE WHEN json_type(j, '$.bank.currency') = 'VARCHAR' THEN json_extract_string(j, '$.bank.currency') END AS moeda,
  CASE WHEN json_type(j, '$.crypto.coin') = 'VARCHAR' THEN json_extract_string(j, '$.crypto.coin') END AS criptomoeda,
  CASE WHEN json_type(j, '$.crypto.network') = 'VARCHAR' THEN json_extract_string(j, '$.crypto.network') END AS rede
  FROM e),
users AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn FROM flat WHERE id IS NOT NULL) WHERE rn = 1),
lc AS (
  SELECT *, CASE WHEN ends_with(endpoint, '/countries/states') THEN 'states'
                 WHEN ends_with(endpoint, '/countries/state/cities') THEN 'cities' END AS kind,
         CASE WHEN body IS NOT NULL AND json_valid(body) THEN body END AS v
  FROM locality_responses),
lk AS (
  SELECT *, CASE WHEN kind = 'states' THEN '$.data.states' ELSE '$.data' END AS ppath FROM lc WHERE kind IS NOT NULL),
lr AS (
  SELECT *, CASE WHEN http_status <> 200 THEN 'http_error' WHEN body IS NULL THEN 'no_body' WHEN v IS NULL THEN 'bad_json'
      WHEN json_type(v, '$.error') = 'BOOLEAN' AND CAST(json_extract(v, '$.error') AS BOOLEAN) THEN 'error_flag'
      WHEN coalesce(json_type(v, '$.error'), 'X') <> 'BOOLEAN' THEN 'no_error_flag'
      WHEN json_type(v, ppath) IS NULL OR json_type(v, ppath) = 'NULL' THEN 'no_data'
      WHEN json_type(v, ppath) <> 'ARRAY' THEN 'bad_data' ELSE 'ok' END AS reason
  FROM lk),
states AS (
  SELECT request_id, country, CAST(i AS INTEGER) AS position,
         json_extract_string(v, '$.data.states[' || i || '].name') AS name,
         json_extract_string(v, '$.data.states[' || i || '].state_code') AS state_code
  FROM lr, unnest(range(CAST(json_array_length(v, '$.data.states') AS BIGINT))) AS t(i)
  WHERE kind = 'states' AND reason = 'ok'),
cities AS (
  SELECT request_id, country, state, CAST(i AS INTEGER) AS position, json_extract_string(v, '$.data[' || i || ']') AS city
  FROM lr, unnest(range(CAST(json_array_length(v, '$.data') AS BIGINT))) AS t(i)
  WHERE kind = 'cities' AND reason = 'ok'),
joined AS (
  SELECT c.city AS nome_cidade, s.name AS nome_estado, s.state_code AS codigo_estado, s.position AS state_position,
         c.position AS city_position, c.request_id
  FROM states s JOIN cities c ON c.country = s.country AND c.state = s.name
  WHERE s.country = 'United States' AND s.name IS NOT NULL AND s.name <> ''),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nome_cidade, codigo_estado
                                              ORDER BY state_position, city_position, request_id) AS rn
                 FROM joined WHERE nome_cidade IS NOT NULL AND codigo_estado IS NOT NULL) WHERE rn = 1),
loc AS (
  SELECT CAST(row_number() OVER (ORDER BY state_position, city_position, request_id) AS BIGINT) AS id,
         nome_cidade, nome_estado, codigo_estado, 'United States' AS pais FROM kept)
SELECT u.id, u.cidade, u.UF,
  CASE WHEN u.cidade IS NULL OR u.UF IS NULL THEN 'incomplete'
       WHEN EXISTS (SELECT 1 FROM loc l WHERE l.nome_cidade = u.cidade AND l.codigo_estado = u.UF) THEN 'valid'
       WHEN (SELECT count(DISTINCT codigo_estado) FROM loc l WHERE l.nome_cidade = u.cidade) = 0 THEN 'unknown'
       WHEN (SELECT count(DISTINCT codigo_estado) FROM loc l WHERE l.nome_cidade = u.cidade) = 1 THEN 'repairable'
       ELSE 'ambiguous' END AS status,
  CASE WHEN u.cidade IS NOT NULL AND u.UF IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM loc l WHERE l.nome_cidade = u.cidade AND l.codigo_estado = u.UF)
        AND (SELECT count(DISTINCT codigo_estado) FROM loc l WHERE l.nome_cidade = u.cidade) = 1
       THEN (SELECT min(codigo_estado) FROM loc l WHERE l.nome_cidade = u.cidade) END AS suggested_uf
FROM users u
