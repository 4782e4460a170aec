-- Comments with a token within edit distance 2 of 'delivry'.
SELECT id, sku_id, comment_txt FROM comment_info
WHERE comment_txt IS NOT NULL AND len(list_filter(regexp_extract_all(lower(comment_txt), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+'), lambda t: levenshtein(t, 'delivry') <= 2)) > 0
