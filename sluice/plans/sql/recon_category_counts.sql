WITH cells AS (
  SELECT 's' AS side, u.column_name, u.value
  FROM (SELECT * FROM applications_source) s,
       LATERAL (SELECT unnest(['CODE_GENDER','FLAG_OWN_CAR','FLAG_OWN_REALTY','NAME_INCOME_TYPE','NAME_EDUCATION_TYPE','NAME_FAMILY_STATUS','NAME_HOUSING_TYPE','OCCUPATION_TYPE']) AS column_name,
                        unnest([s.CODE_GENDER, s.FLAG_OWN_CAR, s.FLAG_OWN_REALTY, s.NAME_INCOME_TYPE, s.NAME_EDUCATION_TYPE, s.NAME_FAMILY_STATUS, s.NAME_HOUSING_TYPE, s.OCCUPATION_TYPE]) AS value) u
  UNION ALL
  SELECT 't', u.column_name, u.value
  FROM (SELECT * FROM applications_migrated) t,
       LATERAL (SELECT unnest(['CODE_GENDER','FLAG_OWN_CAR','FLAG_OWN_REALTY','NAME_INCOME_TYPE','NAME_EDUCATION_TYPE','NAME_FAMILY_STATUS','NAME_HOUSING_TYPE','OCCUPATION_TYPE']) AS column_name,
                        unnest([t.CODE_GENDER, t.FLAG_OWN_CAR, t.FLAG_OWN_REALTY, t.NAME_INCOME_TYPE, t.NAME_EDUCATION_TYPE, t.NAME_FAMILY_STATUS, t.NAME_HOUSING_TYPE, t.OCCUPATION_TYPE]) AS value) u)
SELECT column_name, value,
       CAST(count(*) FILTER (WHERE side = 's') AS BIGINT) AS source_rows,
       CAST(count(*) FILTER (WHERE side = 't') AS BIGINT) AS target_rows,
       CAST(count(*) FILTER (WHERE side = 't') - count(*) FILTER (WHERE side = 's') AS BIGINT) AS difference
FROM cells GROUP BY column_name, value
