-- BM25 (k1 1.2, b 0.75) of comments for 'fast delivery', statistics over the whole table.
WITH d AS (SELECT id, regexp_extract_all(lower(comment_txt), '\p{Han}|(?:[^\P{L}\p{Han}]|\p{Nd})+') AS toks FROM comment_info WHERE comment_txt IS NOT NULL),
stats AS (SELECT count(*) AS n, avg(len(toks)) AS avgdl FROM d),
q AS (SELECT unnest(['fast', 'delivery']) AS t),
tf AS (
    SELECT d.id, len(d.toks) AS dl, q.t, len(list_filter(d.toks, lambda x: x = q.t)) AS f
    FROM d, q
),
df AS (SELECT t, count(*) AS nt FROM tf WHERE f > 0 GROUP BY t),
s AS (
    SELECT tf.id, sum(ln(1 + (stats.n - df.nt + 0.5) / (df.nt + 0.5)) * tf.f * 2.2
                      / (tf.f + 1.2 * (0.25 + 0.75 * tf.dl / stats.avgdl))) AS score
    FROM tf JOIN df ON tf.t = df.t, stats WHERE tf.f > 0 GROUP BY tf.id
)
SELECT id, score, CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank FROM s WHERE score > 0
