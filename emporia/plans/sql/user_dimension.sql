-- Current users (latest by ts, then seq) with age band and gender label as of 2026-03-16.
WITH cur_user_info AS (
    SELECT data FROM (
        SELECT data, row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(data, '$.id') AS BIGINT)
                                         ORDER BY ts DESC, seq DESC) AS rn
        FROM db_changes
        WHERE "table" = 'user_info' AND type IN ('insert', 'update', 'bootstrap-insert')
          AND data IS NOT NULL AND trim(data) <> '{}'
    ) WHERE rn = 1
),
users AS (
    SELECT TRY_CAST(json_extract_string(data, '$.id') AS BIGINT) AS id, json_extract_string(data, '$.user_level') AS user_level,
           TRY_CAST(json_extract_string(data, '$.birthday') AS DATE) AS birthday, json_extract_string(data, '$.gender') AS gender
    FROM cur_user_info
),
user_dim AS (
    SELECT id, user_level, birthday, gender,
           CASE WHEN birthday IS NULL THEN NULL
                WHEN 2026 - year(birthday) < 20 THEN '20岁以下'
                WHEN 2026 - year(birthday) < 30 THEN '20岁到30岁之间'
                ELSE '30岁以上' END AS age_group,
           CASE gender WHEN 'F' THEN '女' WHEN 'M' THEN '男' END AS gender_label
    FROM users
)
SELECT * FROM user_dim
