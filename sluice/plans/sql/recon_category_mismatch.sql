SELECT DISTINCT a.NAME_EDUCATION_TYPE
FROM applications_source a LEFT JOIN applications_migrated b ON a.id = b.id
WHERE NOT coalesce(a.NAME_EDUCATION_TYPE = b.NAME_EDUCATION_TYPE, false)
