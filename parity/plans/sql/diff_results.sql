-- Multiset difference of (jan_code, price, qty) between stock_src and stock_dst.
WITH l AS (SELECT jan_code, price, qty, count(*) AS a FROM stock_src GROUP BY ALL),
     r AS (SELECT jan_code, price, qty, count(*) AS b FROM stock_dst GROUP BY ALL),
     j AS (
        SELECT coalesce(l.jan_code, r.jan_code) AS jan_code, coalesce(l.price, r.price) AS price,
               coalesce(l.qty, r.qty) AS qty, coalesce(a, 0) AS a, coalesce(b, 0) AS b
        FROM l FULL OUTER JOIN r
          ON l.jan_code IS NOT DISTINCT FROM r.jan_code AND l.price IS NOT DISTINCT FROM r.price
         AND l.qty IS NOT DISTINCT FROM r.qty
     )
SELECT CASE WHEN a > b THEN 'left_only' ELSE 'right_only' END AS side, jan_code, price, qty,
       abs(a - b)::BIGINT AS n
FROM j WHERE a <> b
