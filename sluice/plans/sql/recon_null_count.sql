SELECT CAST(count(*) FILTER (WHERE a.FLAG_WORK_PHONE IS NULL OR b.FLAG_WORK_PHONE IS NULL) AS BIGINT) AS null_pairs,
       CAST(count(*) FILTER (WHERE b.id IS NULL) AS BIGINT) AS unmatched,
       CAST(count(*) FILTER (WHERE b.id IS NOT NULL AND a.FLAG_WORK_PHONE IS NULL) AS BIGINT) AS source_null,
       CAST(count(*) FILTER (WHERE b.id IS NOT NULL AND a.FLAG_WORK_PHONE IS NOT NULL AND b.FLAG_WORK_PHONE IS NULL) AS BIGINT) AS target_null
FROM applications_source a LEFT JOIN applications_migrated b ON a.id = b.id
