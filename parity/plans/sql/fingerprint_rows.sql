-- SHA-256 of the pipe-joined printed values of each stock_src row.
SELECT jan_code, sha256(concat_ws('|',
    coalesce(item_id::VARCHAR, 'NULL'),
    coalesce(regexp_replace(item_name, '^\s+|\s+$', '', 'g'), 'NULL'),
    coalesce(regexp_replace(maker, '^\s+|\s+$', '', 'g'), 'NULL'),
    coalesce(regexp_replace(category, '^\s+|\s+$', '', 'g'), 'NULL'),
    coalesce(price::VARCHAR, 'NULL'),
    coalesce(qty::VARCHAR, 'NULL'),
    coalesce(CASE WHEN isnan(weight_kg) THEN 'NaN' ELSE weight_kg::VARCHAR END, 'NULL'),
    coalesce(CASE WHEN isnan(discount_rate) THEN 'NaN' ELSE discount_rate::VARCHAR END, 'NULL'),
    coalesce(strftime(created_at, '%Y-%m-%dT%H:%M:%SZ'), 'NULL'),
    coalesce(strftime(timezone('UTC', updated_at), '%Y-%m-%dT%H:%M:%SZ'), 'NULL'),
    coalesce(lower(hex(name_raw)), 'NULL'),
    coalesce(regexp_replace(note, '^\s+|\s+$', '', 'g'), 'NULL'),
    coalesce(is_active::VARCHAR, 'NULL'),
    coalesce(regexp_replace(attrs, '^\s+|\s+$', '', 'g'), 'NULL'))) AS row_hash
FROM stock_src
