-- Broken target constraints of stock_src rows, one row per row and rule.
SELECT jan_code, 'jan_code' AS column_name, 'bad_format' AS reason FROM stock_src
WHERE jan_code IS NULL OR NOT regexp_full_match(jan_code, '[0-9]{13}')
UNION ALL SELECT jan_code, 'item_name', 'too_long' FROM stock_src WHERE length(item_name) > 200
UNION ALL SELECT jan_code, 'maker', 'too_long' FROM stock_src WHERE length(maker) > 40
UNION ALL SELECT jan_code, 'note', 'too_long' FROM stock_src WHERE length(note) > 4000
UNION ALL SELECT jan_code, 'price', 'too_long' FROM stock_src WHERE abs(price) >= 10000000000
