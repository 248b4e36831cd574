SELECT DISTINCT round(CAST(b.AMT_INCOME_TOTAL AS DOUBLE) / nullif(CAST(a.AMT_INCOME_TOTAL AS DOUBLE), 0), 9) AS factor
FROM applications_source a JOIN applications_migrated b ON a.id = b.id
