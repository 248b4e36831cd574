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
, seq AS (
  SELECT *, lag(response_id) OVER w AS old_rid,
  lag(primeiro_nome) OVER w AS p_primeiro_nome,
  lag(sobrenome) OVER w AS p_sobrenome,
  lag(idade) OVER w AS p_idade,
  lag(email) OVER w AS p_email,
  lag(username) OVER w AS p_username,
  lag(cidade) OVER w AS p_cidade,
  lag(estado) OVER w AS p_estado,
  lag(UF) OVER w AS p_UF,
  lag(pais) OVER w AS p_pais,
  lag(universidade) OVER w AS p_universidade,
  lag(empresa) OVER w AS p_empresa,
  lag(setor) OVER w AS p_setor,
  lag(cargo) OVER w AS p_cargo,
  lag(estado_empresa) OVER w AS p_estado_empresa,
  lag(cartao) OVER w AS p_cartao,
  lag(moeda) OVER w AS p_moeda,
  lag(criptomoeda) OVER w AS p_criptomoeda,
  lag(rede) OVER w AS p_rede,
  row_number() OVER w AS k
  FROM flat WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY fetched_at, response_id, position))
SELECT id, 'primeiro_nome' AS column_name, CAST(p_primeiro_nome AS VARCHAR) AS old_value, CAST(primeiro_nome AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND primeiro_nome IS DISTINCT FROM p_primeiro_nome
UNION ALL
SELECT id, 'sobrenome' AS column_name, CAST(p_sobrenome AS VARCHAR) AS old_value, CAST(sobrenome AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND sobrenome IS DISTINCT FROM p_sobrenome
UNION ALL
SELECT id, 'idade' AS column_name, CAST(p_idade AS VARCHAR) AS old_value, CAST(idade AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND idade IS DISTINCT FROM p_idade
UNION ALL
SELECT id, 'email' AS column_name, CAST(p_email AS VARCHAR) AS old_value, CAST(email AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND email IS DISTINCT FROM p_email
UNION ALL
SELECT id, 'username' AS column_name, CAST(p_username AS VARCHAR) AS old_value, CAST(username AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND username IS DISTINCT FROM p_username
UNION ALL
SELECT id, 'cidade' AS column_name, CAST(p_cidade AS VARCHAR) AS old_value, CAST(cidade AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND cidade IS DISTINCT FROM p_cidade
UNION ALL
SELECT id, 'estado' AS column_name, CAST(p_estado AS VARCHAR) AS old_value, CAST(estado AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND estado IS DISTINCT FROM p_estado
UNION ALL
SELECT id, 'UF' AS column_name, CAST(p_UF AS VARCHAR) AS old_value, CAST(UF AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND UF IS DISTINCT FROM p_UF
UNION ALL
SELECT id, 'pais' AS column_name, CAST(p_pais AS VARCHAR) AS old_value, CAST(pais AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND pais IS DISTINCT FROM p_pais
UNION ALL
SELECT id, 'universidade' AS column_name, CAST(p_universidade AS VARCHAR) AS old_value, CAST(universidade AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND universidade IS DISTINCT FROM p_universidade
UNION ALL
SELECT id, 'empresa' AS column_name, CAST(p_empresa AS VARCHAR) AS old_value, CAST(empresa AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND empresa IS DISTINCT FROM p_empresa
UNION ALL
SELECT id, 'setor' AS column_name, CAST(p_setor AS VARCHAR) AS old_value, CAST(setor AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND setor IS DISTINCT FROM p_setor
UNION ALL
SELECT id, 'cargo' AS column_name, CAST(p_cargo AS VARCHAR) AS old_value, CAST(cargo AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND cargo IS DISTINCT FROM p_cargo
UNION ALL
SELECT id, 'estado_empresa' AS column_name, CAST(p_estado_empresa AS VARCHAR) AS old_value, CAST(estado_empresa AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND estado_empresa IS DISTINCT FROM p_estado_empresa
UNION ALL
SELECT id, 'cartao' AS column_name, CAST(p_cartao AS VARCHAR) AS old_value, CAST(cartao AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND cartao IS DISTINCT FROM p_cartao
UNION ALL
SELECT id, 'moeda' AS column_name, CAST(p_moeda AS VARCHAR) AS old_value, CAST(moeda AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND moeda IS DISTINCT FROM p_moeda
UNION ALL
SELECT id, 'criptomoeda' AS column_name, CAST(p_criptomoeda AS VARCHAR) AS old_value, CAST(criptomoeda AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND criptomoeda IS DISTINCT FROM p_criptomoeda
UNION ALL
SELECT id, 'rede' AS column_name, CAST(p_rede AS VARCHAR) AS old_value, CAST(rede AS VARCHAR) AS new_value, old_rid AS old_response_id, response_id AS new_response_id, fetched_at AS changed_at FROM seq WHERE k > 1 AND rede IS DISTINCT FROM p_rede
