-- Tokens of each search phrase with their 0-based positions.
WITH t AS (
    SELECT common.mid AS mid, ts, regexp_extract_all(lower(page.item), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+') AS toks
    FROM app_log WHERE page.page_id = 'good_list' AND page.item IS NOT NULL
)
SELECT mid, ts, CAST(i - 1 AS INTEGER) AS pos, toks[i] AS keyword
FROM t, range(1, len(toks) + 1) r(i)
