-- One row per displays element of rows that have a page.
WITH d AS (SELECT common.mid AS mid, ts, page.page_id AS page_id, unnest(displays) AS e FROM app_log WHERE page IS NOT NULL)
SELECT mid, ts, page_id, e.display_type, e.item, e.item_type, e."order" AS display_order, e.pos_id
FROM d WHERE e IS NOT NULL
