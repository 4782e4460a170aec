-- Valid changes no routing rule accepts, per table and type.
WITH v AS (
    SELECT "table", type, CASE WHEN type = 'bootstrap-insert' THEN 'insert' ELSE type END AS op
    FROM db_changes WHERE "table" IS NOT NULL AND data IS NOT NULL AND length(data) > 3
),
r AS (SELECT DISTINCT ON (source_table, operate_type) * FROM table_process)
SELECT v."table", v.type, count(*) AS n
FROM v LEFT JOIN r ON r.source_table = v."table" AND r.operate_type = v.op
WHERE v.op NOT IN ('insert', 'update') OR r.source_table IS NULL OR lower(r.sink_type) NOT IN ('hbase', 'kafka')
GROUP BY 1, 2
