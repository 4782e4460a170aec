-- Search-phrase tokens per ten-second window; each Han ideograph is a token of its own.
WITH toks AS (
    SELECT ts, unnest(regexp_extract_all(lower(page.item), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+')) AS keyword
    FROM app_log WHERE page.page_id = 'good_list' AND page.item IS NOT NULL
)
SELECT make_timestamp((ts - ts % 10000) * 1000) AS stt, make_timestamp((ts - ts % 10000 + 10000) * 1000) AS edt,
       keyword, 'SEARCH' AS source, count(*) AS ct
FROM toks GROUP BY 1, 2, 3
