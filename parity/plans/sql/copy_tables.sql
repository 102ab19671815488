-- Copy summary of stock_src into stock_item: rows with item_name over 200 characters are rejected.
SELECT 'stock_src' AS source_table, 'stock_item' AS target_table, count(*) AS source_rows,
       count(*) FILTER (WHERE item_name IS NULL OR length(item_name) <= 200) AS copied_rows,
       count(*) FILTER (WHERE length(item_name) > 200) AS rejected_rows,
       CASE WHEN count(*) FILTER (WHERE length(item_name) > 200) = 0 THEN 'success' ELSE 'incomplete' END AS status
FROM stock_src
