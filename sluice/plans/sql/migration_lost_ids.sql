WITH missing AS (
  SELECT id, row(CODE_GENDER, CAST(round(AMT_INCOME_TOTAL * 100) AS BIGINT), CAST(DAYS_BIRTH AS BIGINT),
             FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, NAME_INCOME_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_EMPLOYED,
             FLAG_MOBIL, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS) AS v
  FROM applications_source s WHERE NOT EXISTS (SELECT 1 FROM applications_migrated m WHERE m.id = s.id)),
stray AS (
  SELECT row_number() OVER () AS n, id,
         row(CASE WHEN lower(CODE_GENDER) = 'male' THEN 'M' WHEN CODE_GENDER IS NOT NULL THEN 'F' END,
             CAST(round(AMT_INCOME_TOTAL) AS BIGINT), CAST(-DAYS_BIRTH AS BIGINT),
             FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, NAME_INCOME_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, DAYS_EMPLOYED,
             FLAG_MOBIL, FLAG_PHONE, FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS) AS v
  FROM applications_migrated m WHERE NOT EXISTS (SELECT 1 FROM applications_source s WHERE m.id = s.id)),
fit AS (SELECT DISTINCT m.id, t.n, t.id AS stray_id FROM missing m JOIN stray t ON CAST(m.v AS VARCHAR) = CAST(t.v AS VARCHAR)),
counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS fits, count(*) OVER (PARTITION BY n) AS owners FROM fit),
ids AS (SELECT DISTINCT id FROM missing)
SELECT i.id, CASE WHEN max(fits) IS NULL THEN 'absent' WHEN max(fits) = 1 AND max(owners) = 1 THEN 'found' ELSE 'ambiguous' END,
       coalesce(max(fits), 0), CASE WHEN max(fits) = 1 AND max(owners) = 1 THEN max(stray_id) END
FROM ids i LEFT JOIN counted c ON i.id = c.id GROUP BY i.id
