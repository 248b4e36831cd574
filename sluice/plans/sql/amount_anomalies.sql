WITH dl AS (
  SELECT drop_id, line_no, any_value(line) AS line, count(*) AS copies FROM payment_lines GROUP BY drop_id, line_no),
split AS (
  SELECT drop_id, line_no, line, copies,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                                  THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM dl),
hdr AS (
  SELECT drop_id, fields AS raw_names,
         list_transform(fields, lambda n: lower(regexp_replace(n, '^\s+|\s+$', '', 'g'))) AS names
  FROM split WHERE line_no = 1),
hdr2 AS (
  SELECT *, list_transform(names, lambda n: replace(n, ' ', '_')) AS canon,
         length(list_distinct(names)) < length(names) AS collision FROM hdr),
recs AS (
  SELECT s.drop_id, s.line_no, s.line, s.fields, h.canon, h.collision, length(h.raw_names) AS n_fields
  FROM split s JOIN hdr2 h USING (drop_id) WHERE s.line_no > 1),
cells AS (
  SELECT drop_id, line_no, line, collision, n_fields, length(fields) AS n_got,
    CASE WHEN regexp_replace(fields[list_position(canon, 'payment_id')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'payment_id')] END AS r_payment_id,
    CASE WHEN regexp_replace(fields[list_position(canon, 'customer_id')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'customer_id')] END AS r_customer_id,
    CASE WHEN regexp_replace(fields[list_position(canon, 'contract_id')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'contract_id')] END AS r_contract_id,
    CASE WHEN regexp_replace(fields[list_position(canon, 'installment')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'installment')] END AS r_installment,
    CASE WHEN regexp_replace(fields[list_position(canon, 'amount')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'amount')] END AS r_amount,
    CASE WHEN regexp_replace(fields[list_position(canon, 'due_date')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'due_date')] END AS r_due_date,
    CASE WHEN regexp_replace(fields[list_position(canon, 'paid_at')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'paid_at')] END AS r_paid_at,
    CASE WHEN regexp_replace(fields[list_position(canon, 'status')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'status')] END AS r_status,
    CASE WHEN regexp_replace(fields[list_position(canon, 'channel')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'channel')] END AS r_channel,
    CASE WHEN regexp_replace(fields[list_position(canon, 'payer_name')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'payer_name')] END AS r_payer_name,
    CASE WHEN regexp_replace(fields[list_position(canon, 'obs')], '^\s+|\s+$', '', 'g') IN ('', 'NA') THEN NULL
         ELSE fields[list_position(canon, 'obs')] END AS r_obs
  FROM recs),
typed AS (
  SELECT drop_id, line_no, line, collision, n_fields, n_got, r_amount, r_payment_id,
    CASE WHEN regexp_matches(regexp_replace(r_payment_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(r_payment_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS payment_id,
    CASE WHEN regexp_matches(regexp_replace(r_customer_id, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(r_customer_id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS customer_id,
    r_contract_id AS contract_id,
    CASE WHEN regexp_matches(regexp_replace(r_installment, '^\s+|\s+$', '', 'g'), '^[+-]?[0-9]+$') THEN TRY_CAST(regexp_replace(r_installment, '^\s+|\s+$', '', 'g') AS INTEGER) END AS installment,
    CASE WHEN regexp_matches(regexp_replace(r_amount, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$') THEN TRY_CAST(replace(regexp_replace(r_amount, '^\s+|\s+$', '', 'g'), ',', '.') AS DOUBLE) END AS amount,
    CASE WHEN regexp_matches(regexp_replace(r_due_date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(regexp_replace(r_due_date, '^\s+|\s+$', '', 'g') AS DATE) END AS due_date,
    CASE WHEN regexp_matches(regexp_replace(r_paid_at, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(regexp_replace(r_paid_at, '^\s+|\s+$', '', 'g') AS TIMESTAMP) END AS paid_at,
    r_status AS status, r_channel AS channel, r_payer_name AS payer_name, r_obs AS obs
  FROM cells),
scan AS (SELECT drop_id, line_no, payment_id, customer_id, contract_id, installment, amount, due_date, paid_at, status, channel, payer_name, obs FROM typed WHERE NOT collision),
records AS (
  SELECT s.drop_id, s.line_no, s.payment_id, s.customer_id, s.contract_id, s.installment, s.amount, s.due_date, s.paid_at,
         upper(regexp_replace(s.status, '^\s+|\s+$', '', 'g')) AS status, s.channel, s.payer_name, s.obs, d.dropped_at
  FROM scan s JOIN payment_drops d USING (drop_id)),
current AS (
  SELECT payment_id, customer_id, contract_id, installment, amount, due_date, paid_at, status, drop_id, line_no, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY dropped_at DESC, drop_id DESC, line_no DESC) AS rn,
           count(*) OVER (PARTITION BY payment_id) AS versions
    FROM records WHERE payment_id IS NOT NULL) WHERE rn = 1),
last_drop AS (SELECT CAST(max(dropped_at) AS DATE) AS as_of FROM payment_drops),
open AS (SELECT c.*, a.as_of, a.as_of - c.due_date AS d FROM current c, last_drop a WHERE status IN ('OPEN', 'LATE')),
balance AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS open_payments, sum(amount) AS open_amount, min(due_date) AS oldest_due,
         CAST(any_value(as_of) - min(due_date) AS INTEGER) AS days_past_due
  FROM open GROUP BY customer_id)
SELECT r.drop_id, r.line_no, r.customer_id, r.amount, s.m AS mean_amount, (r.amount - s.m) / s.sd AS z
  FROM scan r JOIN (SELECT customer_id, avg(amount) AS m, stddev_pop(amount) AS sd, count(*) AS n FROM scan
   WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY customer_id) s USING (customer_id) WHERE r.amount IS NOT NULL AND s.n >= 10 AND s.sd > 0 AND abs(r.amount - s.m) > 3 * s.sd
