-- Keys repeated in stock_dst, with their count and whether all copies are equal.
WITH k AS (
    SELECT regexp_replace(jan_code, '^\s+|\s+$', '', 'g') AS key, * FROM stock_dst
), per_row AS (
    SELECT key, jan_code, item_id, item_name, maker, category, price, qty, weight_kg, discount_rate,
           created_at, updated_at, name_raw, note, is_active, attrs, count(*) AS c
    FROM k GROUP BY ALL
)
SELECT key AS jan_code, sum(c)::BIGINT AS n, count(*) = 1 AS identical
FROM per_row
GROUP BY key
HAVING sum(c) > 1
