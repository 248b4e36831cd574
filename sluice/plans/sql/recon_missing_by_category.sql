SELECT a.NAME_EDUCATION_TYPE, CAST(count(*) AS BIGINT) AS source_rows,
       CAST(count(*) FILTER (WHERE a.id IS NULL OR a.id NOT IN (SELECT id FROM applications_migrated WHERE id IS NOT NULL)) AS BIGINT) AS missing,
       count(*) FILTER (WHERE a.id IS NULL OR a.id NOT IN (SELECT id FROM applications_migrated WHERE id IS NOT NULL)) / count(*) AS missing_share
FROM applications_source a GROUP BY a.NAME_EDUCATION_TYPE
