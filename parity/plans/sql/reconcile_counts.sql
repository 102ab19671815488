-- Active rows of both stock tables, with a match flag.
SELECT 'stock_src' AS source_table, 'stock_dst' AS target_table, s.c AS source_count, t.c AS target_count,
       CASE WHEN s.c = t.c THEN 'match' ELSE 'mismatch' END AS status
FROM (SELECT count(*) AS c FROM stock_src WHERE is_active = true) s,
     (SELECT count(*) AS c FROM stock_dst WHERE is_active = true) t
