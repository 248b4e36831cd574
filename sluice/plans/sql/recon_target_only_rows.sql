SELECT b.id, CAST(count(*) AS BIGINT) AS rows
FROM applications_migrated b
WHERE b.id IS NULL OR b.id NOT IN (SELECT id FROM applications_source WHERE id IS NOT NULL)
GROUP BY b.id
