SELECT CAST(count(*) AS BIGINT) AS missing
FROM applications_source a
WHERE a.id IS NULL OR NOT EXISTS (SELECT 1 FROM applications_migrated b WHERE b.id = a.id)
