-- Comments not about SKU 7; a null SKU is kept.
SELECT * FROM comment_info WHERE NOT coalesce(sku_id IN (7), false)
