-- The bulk-load CSV line of each stock_src row: \N for NULL, quotes where needed.
SELECT jan_code, CASE WHEN jan_code::VARCHAR IS NULL THEN '\N' WHEN regexp_matches(jan_code::VARCHAR, '[,"\r\n]') THEN '"' || replace(jan_code::VARCHAR, '"', '""') || '"' ELSE jan_code::VARCHAR END || ',' || CASE WHEN item_id::VARCHAR IS NULL THEN '\N' WHEN regexp_matches(item_id::VARCHAR, '[,"\r\n]') THEN '"' || replace(item_id::VARCHAR, '"', '""') || '"' ELSE item_id::VARCHAR END || ',' || CASE WHEN item_name::VARCHAR IS NULL THEN '\N' WHEN regexp_matches(item_name::VARCHAR, '[,"\r\n]') THEN '"' || replace(item_name::VARCHAR, '"', '""') || '"' ELSE item_name::VARCHAR END || ',' || CASE WHEN maker::VARCHAR IS NULL THEN '\N' WHEN regexp_matches(maker::VARCHAR, '[,"\r\n]') THEN '"' || replace(maker::VARCHAR, '"', '""') || '"' ELSE maker::VARCHAR END || ',' || CASE WHEN category::VARCHAR IS NULL THEN '\N' WHEN regexp_matches(category::VARCHAR, '[,"\r\n]') THEN '"' || replace(category::VARCHAR, '"', '""') || '"' ELSE category::VARCHAR END || ',' || CASE WHEN price::VARCHAR IS NULL THEN '\N' WHEN regexp_matches(price::VARCHAR, '[,"\r\n]') THEN '"' || replace(price::VARCHAR, '"', '""') || '"' ELSE price::VARCHAR END || ',' || CASE WHEN qty::VARCHAR IS NULL THEN '\N' WHEN regexp_matches(qty::VARCHAR, '[,"\r\n]') THEN '"' || replace(qty::VARCHAR, '"', '""') || '"' ELSE qty::VARCHAR END || ',' || CASE WHEN CASE WHEN isnan(weight_kg) THEN 'NaN' ELSE weight_kg::VARCHAR END IS NULL THEN '\N' WHEN regexp_matches(CASE WHEN isnan(weight_kg) THEN 'NaN' ELSE weight_kg::VARCHAR END, '[,"\r\n]') THEN '"' || replace(CASE WHEN isnan(weight_kg) THEN 'NaN' ELSE weight_kg::VARCHAR END, '"', '""') || '"' ELSE CASE WHEN isnan(weight_kg) THEN 'NaN' ELSE weight_kg::VARCHAR END END || ',' || CASE WHEN CASE WHEN isnan(discount_rate) THEN 'NaN' ELSE discount_rate::VARCHAR END IS NULL THEN '\N' WHEN regexp_matches(CASE WHEN isnan(discount_rate) THEN 'NaN' ELSE discount_rate::VARCHAR END, '[,"\r\n]') THEN '"' || replace(CASE WHEN isnan(discount_rate) THEN 'NaN' ELSE discount_rate::VARCHAR END, '"', '""') || '"' ELSE CASE WHEN isnan(discount_rate) THEN 'NaN' ELSE discount_rate::VARCHAR END END || ',' || CASE WHEN strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') IS NULL THEN '\N' WHEN regexp_matches(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '[,"\r\n]') THEN '"' || replace(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '"', '""') || '"' ELSE strftime(created_at, '%Y-%m-%d %H:%M:%S.%f') END || ',' || CASE WHEN strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f') IS NULL THEN '\N' WHEN regexp_matches(strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f'), '[,"\r\n]') THEN '"' || replace(strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f'), '"', '""') || '"' ELSE strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f') END || ',' || CASE WHEN '\x' || lower(hex(name_raw)) IS NULL THEN '\N' WHEN regexp_matches('\x' || lower(hex(name_raw)), '[,"\r\n]') THEN '"' || replace('\x' || lower(hex(name_raw)), '"', '""') || '"' ELSE '\x' || lower(hex(name_raw)) END || ',' || CASE WHEN note::VARCHAR IS NULL THEN '\N' WHEN regexp_matches(note::VARCHAR, '[,"\r\n]') THEN '"' || replace(note::VARCHAR, '"', '""') || '"' ELSE note::VARCHAR END || ',' || CASE WHEN is_active::VARCHAR IS NULL THEN '\N' WHEN regexp_matches(is_active::VARCHAR, '[,"\r\n]') THEN '"' || replace(is_active::VARCHAR, '"', '""') || '"' ELSE is_active::VARCHAR END || ',' || CASE WHEN attrs::VARCHAR IS NULL THEN '\N' WHEN regexp_matches(attrs::VARCHAR, '[,"\r\n]') THEN '"' || replace(attrs::VARCHAR, '"', '""') || '"' ELSE attrs::VARCHAR END AS line FROM stock_src
