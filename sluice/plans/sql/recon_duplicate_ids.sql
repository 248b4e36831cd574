SELECT 'source' AS side, id, CAST(count(*) AS BIGINT) AS rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM applications_source s2 WHERE s2.id = s.id)) AS BIGINT) AS distinct_rows
FROM applications_source s WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'target', id, CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM applications_migrated t2 WHERE t2.id = t.id)) AS BIGINT)
FROM applications_migrated t WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
