-- Rows per equal-width range of stock_dst.item_id in 10 ranges, NULL keys apart.
WITH b AS (
    SELECT min(item_id) AS lo, max(item_id) AS hi, greatest(1, (max(item_id) - min(item_id) + 1) // 10) AS w
    FROM stock_dst
), r AS (
    SELECT k::INTEGER AS range_no, lo + (k - 1) * w AS range_lo,
           CASE WHEN k = 10 THEN hi ELSE lo + k * w - 1 END AS range_hi
    FROM b, range(1, 11) t(k)
), c AS (
    SELECT least(10, (item_id - lo) // w + 1)::INTEGER AS range_no, count(*) AS n
    FROM stock_dst, b WHERE item_id IS NOT NULL GROUP BY 1
)
SELECT r.range_no, r.range_lo, r.range_hi, coalesce(c.n, 0)::BIGINT AS rows
FROM r LEFT JOIN c ON c.range_no = r.range_no
UNION ALL
SELECT NULL, NULL, NULL, count(*) FROM stock_dst WHERE item_id IS NULL HAVING count(*) > 0
