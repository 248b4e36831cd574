WITH m AS (SELECT CAST(count(*) AS BIGINT) AS missing
FROM applications_source a
WHERE a.id IS NULL OR NOT EXISTS (SELECT 1 FROM applications_migrated b WHERE b.id = a.id)),
f AS (SELECT DISTINCT round(CAST(b.AMT_INCOME_TOTAL AS DOUBLE) / nullif(CAST(a.AMT_INCOME_TOTAL AS DOUBLE), 0), 9) AS factor
FROM applications_source a JOIN applications_migrated b ON a.id = b.id),
c AS (SELECT DISTINCT a.NAME_EDUCATION_TYPE
FROM applications_source a LEFT JOIN applications_migrated b ON a.id = b.id
WHERE NOT coalesce(a.NAME_EDUCATION_TYPE = b.NAME_EDUCATION_TYPE, false)),
s AS (SELECT CAST(sum(a.DAYS_BIRTH + b.DAYS_BIRTH) AS BIGINT) AS residual,
       CAST(count(*) FILTER (WHERE a.DAYS_BIRTH + b.DAYS_BIRTH <> 0) AS BIGINT) AS nonzero_pairs
FROM applications_source a LEFT JOIN applications_migrated b ON a.id = b.id
WHERE NOT coalesce(a.DAYS_BIRTH = b.DAYS_BIRTH, false)),
n AS (SELECT CAST(count(*) FILTER (WHERE a.FLAG_WORK_PHONE IS NULL OR b.FLAG_WORK_PHONE IS NULL) AS BIGINT) AS null_pairs,
       CAST(count(*) FILTER (WHERE b.id IS NULL) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE b.id IS NOT NULL AND a.FLAG_WORK_PHONE IS NULL) AS BIGINT) AS source_null,
       CAST(count(*) FILTER (WHERE b.id IS NOT NULL AND a.FLAG_WORK_PHONE IS NOT NULL AND b.FLAG_WORK_PHONE IS NULL) AS BIGINT) AS target_null
FROM applications_source a LEFT JOIN applications_migrated b ON a.id = b.id),
fnd AS (
  SELECT 'missing_rows' AS "check", 'id' AS column_name, CAST(NULL AS VARCHAR) AS value, CAST(missing AS DOUBLE) AS metric, CAST(NULL AS BIGINT) AS detail FROM m
  UNION ALL SELECT 'scale_factor', 'AMT_INCOME_TOTAL', NULL, factor, NULL FROM f
  UNION ALL SELECT 'category_mismatch', 'NAME_EDUCATION_TYPE', NAME_EDUCATION_TYPE, NULL, NULL FROM c
  UNION ALL SELECT 'sign_residual', 'DAYS_BIRTH', NULL, CAST(residual AS DOUBLE), nonzero_pairs FROM s
  UNION ALL SELECT 'null_pairs', 'FLAG_WORK_PHONE', NULL, CAST(null_pairs AS DOUBLE), unmatched FROM n)
SELECT * FROM fnd
