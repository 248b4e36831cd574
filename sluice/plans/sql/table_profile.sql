SELECT 'applications_source' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(id) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(id AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(id AS DOUBLE)) AS min_num, max(CAST(id AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_source
UNION ALL
SELECT 'applications_source', 'CODE_GENDER', CAST(count(*) AS BIGINT), CAST(count(*) - count(CODE_GENDER) AS BIGINT), CAST(count(DISTINCT CODE_GENDER) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(CODE_GENDER), max(CODE_GENDER) FROM applications_source
UNION ALL
SELECT 'applications_source', 'FLAG_OWN_CAR', CAST(count(*) AS BIGINT), CAST(count(*) - count(FLAG_OWN_CAR) AS BIGINT), CAST(count(DISTINCT FLAG_OWN_CAR) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(FLAG_OWN_CAR), max(FLAG_OWN_CAR) FROM applications_source
UNION ALL
SELECT 'applications_source', 'FLAG_OWN_REALTY', CAST(count(*) AS BIGINT), CAST(count(*) - count(FLAG_OWN_REALTY) AS BIGINT), CAST(count(DISTINCT FLAG_OWN_REALTY) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(FLAG_OWN_REALTY), max(FLAG_OWN_REALTY) FROM applications_source
UNION ALL
SELECT 'applications_source' AS table_name, 'CNT_CHILDREN' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CNT_CHILDREN) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(CNT_CHILDREN AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(CNT_CHILDREN AS DOUBLE)) AS min_num, max(CAST(CNT_CHILDREN AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_source
UNION ALL
SELECT 'applications_source' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(AMT_INCOME_TOTAL) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS min_num, max(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_source
UNION ALL
SELECT 'applications_source', 'NAME_INCOME_TYPE', CAST(count(*) AS BIGINT), CAST(count(*) - count(NAME_INCOME_TYPE) AS BIGINT), CAST(count(DISTINCT NAME_INCOME_TYPE) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(NAME_INCOME_TYPE), max(NAME_INCOME_TYPE) FROM applications_source
UNION ALL
SELECT 'applications_source', 'NAME_EDUCATION_TYPE', CAST(count(*) AS BIGINT), CAST(count(*) - count(NAME_EDUCATION_TYPE) AS BIGINT), CAST(count(DISTINCT NAME_EDUCATION_TYPE) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(NAME_EDUCATION_TYPE), max(NAME_EDUCATION_TYPE) FROM applications_source
UNION ALL
SELECT 'applications_source', 'NAME_FAMILY_STATUS', CAST(count(*) AS BIGINT), CAST(count(*) - count(NAME_FAMILY_STATUS) AS BIGINT), CAST(count(DISTINCT NAME_FAMILY_STATUS) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(NAME_FAMILY_STATUS), max(NAME_FAMILY_STATUS) FROM applications_source
UNION ALL
SELECT 'applications_source', 'NAME_HOUSING_TYPE', CAST(count(*) AS BIGINT), CAST(count(*) - count(NAME_HOUSING_TYPE) AS BIGINT), CAST(count(DISTINCT NAME_HOUSING_TYPE) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(NAME_HOUSING_TYPE), max(NAME_HOUSING_TYPE) FROM applications_source
UNION ALL
SELECT 'applications_source' AS table_name, 'DAYS_BIRTH' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(DAYS_BIRTH) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(DAYS_BIRTH AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(DAYS_BIRTH AS DOUBLE)) AS min_num, max(CAST(DAYS_BIRTH AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_source
UNION ALL
SELECT 'applications_source' AS table_name, 'DAYS_EMPLOYED' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(DAYS_EMPLOYED) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(DAYS_EMPLOYED AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(DAYS_EMPLOYED AS DOUBLE)) AS min_num, max(CAST(DAYS_EMPLOYED AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_source
UNION ALL
SELECT 'applications_source' AS table_name, 'FLAG_MOBIL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(FLAG_MOBIL) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(FLAG_MOBIL AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(FLAG_MOBIL AS DOUBLE)) AS min_num, max(CAST(FLAG_MOBIL AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_source
UNION ALL
SELECT 'applications_source' AS table_name, 'FLAG_WORK_PHONE' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(FLAG_WORK_PHONE) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(FLAG_WORK_PHONE AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(FLAG_WORK_PHONE AS DOUBLE)) AS min_num, max(CAST(FLAG_WORK_PHONE AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_source
UNION ALL
SELECT 'applications_source' AS table_name, 'FLAG_PHONE' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(FLAG_PHONE) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(FLAG_PHONE AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(FLAG_PHONE AS DOUBLE)) AS min_num, max(CAST(FLAG_PHONE AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_source
UNION ALL
SELECT 'applications_source' AS table_name, 'FLAG_EMAIL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(FLAG_EMAIL) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(FLAG_EMAIL AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(FLAG_EMAIL AS DOUBLE)) AS min_num, max(CAST(FLAG_EMAIL AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_source
UNION ALL
SELECT 'applications_source', 'OCCUPATION_TYPE', CAST(count(*) AS BIGINT), CAST(count(*) - count(OCCUPATION_TYPE) AS BIGINT), CAST(count(DISTINCT OCCUPATION_TYPE) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(OCCUPATION_TYPE), max(OCCUPATION_TYPE) FROM applications_source
UNION ALL
SELECT 'applications_source' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CNT_FAM_MEMBERS) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS min_num, max(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_source
UNION ALL
SELECT 'applications_migrated' AS table_name, 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(id) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(id AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(id AS DOUBLE)) AS min_num, max(CAST(id AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_migrated
UNION ALL
SELECT 'applications_migrated', 'CODE_GENDER', CAST(count(*) AS BIGINT), CAST(count(*) - count(CODE_GENDER) AS BIGINT), CAST(count(DISTINCT CODE_GENDER) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(CODE_GENDER), max(CODE_GENDER) FROM applications_migrated
UNION ALL
SELECT 'applications_migrated', 'FLAG_OWN_CAR', CAST(count(*) AS BIGINT), CAST(count(*) - count(FLAG_OWN_CAR) AS BIGINT), CAST(count(DISTINCT FLAG_OWN_CAR) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(FLAG_OWN_CAR), max(FLAG_OWN_CAR) FROM applications_migrated
UNION ALL
SELECT 'applications_migrated', 'FLAG_OWN_REALTY', CAST(count(*) AS BIGINT), CAST(count(*) - count(FLAG_OWN_REALTY) AS BIGINT), CAST(count(DISTINCT FLAG_OWN_REALTY) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(FLAG_OWN_REALTY), max(FLAG_OWN_REALTY) FROM applications_migrated
UNION ALL
SELECT 'applications_migrated' AS table_name, 'CNT_CHILDREN' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CNT_CHILDREN) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(CNT_CHILDREN AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(CNT_CHILDREN AS DOUBLE)) AS min_num, max(CAST(CNT_CHILDREN AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_migrated
UNION ALL
SELECT 'applications_migrated' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(AMT_INCOME_TOTAL) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS min_num, max(CAST(AMT_INCOME_TOTAL AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_migrated
UNION ALL
SELECT 'applications_migrated', 'NAME_INCOME_TYPE', CAST(count(*) AS BIGINT), CAST(count(*) - count(NAME_INCOME_TYPE) AS BIGINT), CAST(count(DISTINCT NAME_INCOME_TYPE) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(NAME_INCOME_TYPE), max(NAME_INCOME_TYPE) FROM applications_migrated
UNION ALL
SELECT 'applications_migrated', 'NAME_EDUCATION_TYPE', CAST(count(*) AS BIGINT), CAST(count(*) - count(NAME_EDUCATION_TYPE) AS BIGINT), CAST(count(DISTINCT NAME_EDUCATION_TYPE) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(NAME_EDUCATION_TYPE), max(NAME_EDUCATION_TYPE) FROM applications_migrated
UNION ALL
SELECT 'applications_migrated', 'NAME_FAMILY_STATUS', CAST(count(*) AS BIGINT), CAST(count(*) - count(NAME_FAMILY_STATUS) AS BIGINT), CAST(count(DISTINCT NAME_FAMILY_STATUS) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(NAME_FAMILY_STATUS), max(NAME_FAMILY_STATUS) FROM applications_migrated
UNION ALL
SELECT 'applications_migrated', 'NAME_HOUSING_TYPE', CAST(count(*) AS BIGINT), CAST(count(*) - count(NAME_HOUSING_TYPE) AS BIGINT), CAST(count(DISTINCT NAME_HOUSING_TYPE) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(NAME_HOUSING_TYPE), max(NAME_HOUSING_TYPE) FROM applications_migrated
UNION ALL
SELECT 'applications_migrated' AS table_name, 'DAYS_BIRTH' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(DAYS_BIRTH) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(DAYS_BIRTH AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(DAYS_BIRTH AS DOUBLE)) AS min_num, max(CAST(DAYS_BIRTH AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_migrated
UNION ALL
SELECT 'applications_migrated' AS table_name, 'DAYS_EMPLOYED' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(DAYS_EMPLOYED) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(DAYS_EMPLOYED AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(DAYS_EMPLOYED AS DOUBLE)) AS min_num, max(CAST(DAYS_EMPLOYED AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_migrated
UNION ALL
SELECT 'applications_migrated' AS table_name, 'FLAG_MOBIL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(FLAG_MOBIL) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(FLAG_MOBIL AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(FLAG_MOBIL AS DOUBLE)) AS min_num, max(CAST(FLAG_MOBIL AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_migrated
UNION ALL
SELECT 'applications_migrated' AS table_name, 'FLAG_WORK_PHONE' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(FLAG_WORK_PHONE) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(FLAG_WORK_PHONE AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(FLAG_WORK_PHONE AS DOUBLE)) AS min_num, max(CAST(FLAG_WORK_PHONE AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_migrated
UNION ALL
SELECT 'applications_migrated' AS table_name, 'FLAG_PHONE' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(FLAG_PHONE) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(FLAG_PHONE AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(FLAG_PHONE AS DOUBLE)) AS min_num, max(CAST(FLAG_PHONE AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_migrated
UNION ALL
SELECT 'applications_migrated' AS table_name, 'FLAG_EMAIL' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(FLAG_EMAIL) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(FLAG_EMAIL AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(FLAG_EMAIL AS DOUBLE)) AS min_num, max(CAST(FLAG_EMAIL AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_migrated
UNION ALL
SELECT 'applications_migrated', 'OCCUPATION_TYPE', CAST(count(*) AS BIGINT), CAST(count(*) - count(OCCUPATION_TYPE) AS BIGINT), CAST(count(DISTINCT OCCUPATION_TYPE) AS BIGINT), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), min(OCCUPATION_TYPE), max(OCCUPATION_TYPE) FROM applications_migrated
UNION ALL
SELECT 'applications_migrated' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(CNT_FAM_MEMBERS) AS BIGINT) AS nulls, CAST(count(DISTINCT CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS BIGINT) AS distinct_values, min(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS min_num, max(CAST(CNT_FAM_MEMBERS AS DOUBLE)) AS max_num, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text FROM applications_migrated
