-- Rows of Canal INSERT messages, one per element.
SELECT id, CAST(i - 1 AS INTEGER) AS pos, 'ods_canal_' || "table" AS topic, data[i] AS "row"
FROM canal_changes, range(1, len(data) + 1) r(i)
WHERE type = 'INSERT' AND data IS NOT NULL
