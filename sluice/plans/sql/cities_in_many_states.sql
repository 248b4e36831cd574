WITH lc AS (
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
SELECT nome_cidade, CAST(count(DISTINCT codigo_estado) AS BIGINT) AS n_states,
  list_sort(list_distinct(list(codigo_estado))) AS state_codes FROM loc GROUP BY nome_cidade HAVING count(DISTINCT codigo_estado) >= 2
