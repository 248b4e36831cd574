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
  FROM e)
, users AS (SELECT id, primeiro_nome, sobrenome, idade, email, username, cidade, estado, UF, pais, universidade, empresa, setor, cargo, estado_empresa, cartao, moeda, criptomoeda, rede FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, position DESC) AS rn
  FROM flat WHERE id IS NOT NULL) WHERE rn = 1)
SELECT 'Maior 40 anos (Geral)' AS nm_indicador, count(*) FILTER (WHERE idade > 40) / nullif(count(*), 0) AS vlr_indicador FROM users
UNION ALL SELECT 'Sao clientes mastercard', count(*) FILTER (WHERE cartao = 'Mastercard') / nullif(count(*), 0) FROM users
UNION ALL SELECT 'Cartao em moeda diferente de USD', count(*) FILTER (WHERE moeda <> 'USD') / nullif(count(*), 0) FROM users
UNION ALL SELECT 'Estudaram em Havard', count(*) FILTER (WHERE universidade = 'Harvard University') / nullif(count(*), 0) FROM users
UNION ALL SELECT 'Moram em ' || estado, count(*) / (SELECT count(*) FROM users) FROM users GROUP BY estado
UNION ALL SELECT 'Trabalha em ' || universidade, count(*) / (SELECT count(*) FROM users) FROM users GROUP BY universidade
