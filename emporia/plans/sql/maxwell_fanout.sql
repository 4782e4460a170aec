-- Non-delete changes with a non-empty payload, addressed per source table.
SELECT seq, 'ods_maxwell_' || "table" AS topic, type, data
FROM db_changes
WHERE "table" IS NOT NULL AND data IS NOT NULL AND trim(data) <> '{}' AND coalesce(type, '') <> 'delete'
