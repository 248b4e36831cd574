SELECT CAST(sum(a.DAYS_BIRTH + b.DAYS_BIRTH) AS BIGINT) AS residual,
       CAST(count(*) FILTER (WHERE a.DAYS_BIRTH + b.DAYS_BIRTH <> 0) AS BIGINT) AS nonzero_pairs
FROM applications_source a LEFT JOIN applications_migrated b ON a.id = b.id
WHERE NOT coalesce(a.DAYS_BIRTH = b.DAYS_BIRTH, false)
