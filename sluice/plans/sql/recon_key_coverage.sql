WITH sa AS (SELECT DISTINCT id FROM applications_source WHERE id IS NOT NULL),
     sb AS (SELECT DISTINCT id FROM applications_migrated WHERE id IS NOT NULL)
SELECT (SELECT count(*) FROM applications_source)::BIGINT AS source_rows,
       (SELECT count(*) FROM applications_migrated)::BIGINT AS target_rows,
       (SELECT count(*) FROM sa)::BIGINT AS source_ids,
       (SELECT count(*) FROM sb)::BIGINT AS target_ids,
       (SELECT count(*) FROM sa JOIN sb USING (id))::BIGINT AS matched_ids,
       (SELECT count(*) FROM sa WHERE id NOT IN (SELECT id FROM sb))::BIGINT AS source_only_ids,
       (SELECT count(*) FROM sb WHERE id NOT IN (SELECT id FROM sa))::BIGINT AS target_only_ids,
       (SELECT count(*) FROM applications_migrated WHERE id IS NULL)::BIGINT AS target_null_id_rows,
       (SELECT count(*) FROM applications_source a JOIN applications_migrated b ON a.id = b.id)::BIGINT AS joined_pairs
