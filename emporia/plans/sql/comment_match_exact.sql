-- Comments whose whole text is 'ok'.
SELECT id, sku_id, comment_txt FROM comment_info WHERE comment_txt = 'ok'
