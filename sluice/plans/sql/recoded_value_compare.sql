SELECT a.CODE_GENDER AS source_code, b.CODE_GENDER AS target_value,
       CASE WHEN lower(b.CODE_GENDER) = 'male' THEN 'M' ELSE 'F' END AS recoded,
       coalesce((CASE WHEN lower(b.CODE_GENDER) = 'male' THEN 'M' ELSE 'F' END) = a.CODE_GENDER, false) AS agrees,
       CAST(count(*) AS BIGINT) AS pairs
FROM applications_source a JOIN applications_migrated b ON a.id = b.id
GROUP BY ALL
