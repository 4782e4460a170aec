-- Comments sharing a token with 'fast delivery'.
SELECT id, sku_id, comment_txt FROM comment_info
WHERE comment_txt IS NOT NULL AND list_has_any(regexp_extract_all(lower(comment_txt), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+'), ['fast', 'delivery'])
