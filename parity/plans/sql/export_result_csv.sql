-- FOOD rows of stock_dst with every value as text and times without trailing zeros.
SELECT jan_code::VARCHAR AS jan_code,
       item_id::VARCHAR AS item_id,
       item_name::VARCHAR AS item_name,
       maker::VARCHAR AS maker,
       category::VARCHAR AS category,
       price::VARCHAR AS price,
       qty::VARCHAR AS qty,
       CASE WHEN isnan(weight_kg) THEN 'NaN' ELSE weight_kg::VARCHAR END AS weight_kg,
       CASE WHEN isnan(discount_rate) THEN 'NaN' ELSE discount_rate::VARCHAR END AS discount_rate,
       regexp_replace(regexp_replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '') AS created_at,
       regexp_replace(regexp_replace(strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f'), '0+$', ''), '\.$', '') AS updated_at,
       lower(hex(name_raw)) AS name_raw,
       note::VARCHAR AS note,
       is_active::VARCHAR AS is_active,
       attrs::VARCHAR AS attrs
FROM stock_dst WHERE category = 'FOOD'
