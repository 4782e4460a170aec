-- Comments whose tokens contain 'fast delivery' adjacent and in order.
SELECT id, sku_id, comment_txt FROM comment_info
WHERE comment_txt IS NOT NULL AND position(' fast delivery ' IN ' ' || array_to_string(regexp_extract_all(lower(comment_txt), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+'), ' ') || ' ') > 0
