WITH a AS (
  UNPIVOT (SELECT id, CAST(COLUMNS(* EXCLUDE id) AS VARCHAR) FROM applications_source
           WHERE id IN (SELECT id FROM applications_source GROUP BY id HAVING count(*) = 1))
  ON COLUMNS(* EXCLUDE id) INTO NAME column_name VALUE old),
b AS (
  UNPIVOT (SELECT id, CAST(COLUMNS(* EXCLUDE id) AS VARCHAR) FROM applications_migrated
           WHERE id IN (SELECT id FROM applications_migrated GROUP BY id HAVING count(*) = 1))
  ON COLUMNS(* EXCLUDE id) INTO NAME column_name VALUE new),
pairs AS (
  SELECT a.column_name, a.old, b.new,
         a.column_name IN ('CODE_GENDER', 'FLAG_OWN_CAR', 'FLAG_OWN_REALTY', 'NAME_INCOME_TYPE', 'NAME_EDUCATION_TYPE',
                           'NAME_FAMILY_STATUS', 'NAME_HOUSING_TYPE', 'OCCUPATION_TYPE') AS is_text
  FROM a LEFT JOIN b USING (id, column_name)
  WHERE a.id IN (SELECT id FROM applications_migrated GROUP BY id HAVING count(*) = 1)),
numbers AS (
  SELECT column_name, TRY_CAST(old AS DOUBLE) AS old, TRY_CAST(new AS DOUBLE) AS new,
         CASE WHEN TRY_CAST(old AS DOUBLE) != 0 THEN round(TRY_CAST(new AS DOUBLE) / TRY_CAST(old AS DOUBLE), 9) + 0.0 END AS ratio
  FROM pairs WHERE NOT is_text),
factors AS (
  SELECT column_name, ratio AS factor FROM numbers WHERE ratio IS NOT NULL GROUP BY column_name, ratio
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, ratio) = 1),
targets AS (
  SELECT column_name, old, new AS target FROM pairs WHERE is_text AND new IS NOT NULL GROUP BY column_name, old, new
  QUALIFY row_number() OVER (PARTITION BY column_name, old ORDER BY count(*) DESC, new) = 1)
SELECT n.column_name, NULL, NULL, any_value(factor), any_value(factor) != 1, count(new),
       count(*) FILTER (WHERE ratio = factor OR (old = 0 AND new = 0)), count(*) FILTER (WHERE new IS NULL)
FROM numbers n LEFT JOIN factors f ON n.column_name = f.column_name GROUP BY n.column_name
UNION ALL
SELECT p.column_name, p.old, any_value(target), NULL, any_value(target) != p.old, count(new),
       count(*) FILTER (WHERE new = target), count(*) FILTER (WHERE new IS NULL)
FROM pairs p LEFT JOIN targets t ON p.column_name = t.column_name AND p.old = t.old WHERE is_text GROUP BY p.column_name, p.old
