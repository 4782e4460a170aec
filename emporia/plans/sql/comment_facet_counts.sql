-- Comments per SKU, the ten largest buckets.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, sku_id) AS INTEGER) AS rank, sku_id, count(*) AS doc_count
    FROM comment_info GROUP BY sku_id
) WHERE rank <= 10
