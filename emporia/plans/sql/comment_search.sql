-- Comments rated 1201 that share a token with 'fast delivery product', in pages of 20, and matches per rating.
WITH matches AS (
  SELECT id, sku_id, appraise, create_time FROM comment_info
  WHERE comment_txt IS NOT NULL
    AND list_has_any(regexp_extract_all(lower(comment_txt), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+'), ['fast', 'delivery', 'product'])),
hits AS (SELECT *, row_number() OVER (ORDER BY create_time DESC, id) - 1 AS n FROM matches WHERE appraise = '1201')
SELECT 'hit' AS kind, (n // 20 + 1)::INT AS page, (n % 20 + 1)::INT AS position, id, sku_id, appraise, create_time, NULL::BIGINT AS matches FROM hits
UNION ALL
SELECT 'facet', NULL, NULL, NULL, NULL, appraise, NULL, count(*) FROM matches GROUP BY appraise
