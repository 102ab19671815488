-- Source stock rows whose trimmed key matches no target row.
SELECT s.jan_code, s.item_id, s.item_name, s.price, s.updated_at
FROM stock_src s
WHERE NOT EXISTS (
    SELECT 1 FROM stock_dst d
    WHERE regexp_replace(d.jan_code, '^\s+|\s+$', '', 'g') = regexp_replace(s.jan_code, '^\s+|\s+$', '', 'g')
)
