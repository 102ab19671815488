-- One row per differing cell of keys present once on each side of the stock tables.
WITH s AS (
    SELECT regexp_replace(jan_code, '^\s+|\s+$', '', 'g') AS k, * FROM stock_src
), t AS (
    SELECT regexp_replace(jan_code, '^\s+|\s+$', '', 'g') AS k, * FROM stock_dst
), single AS (
    SELECT s.k AS key, s.* EXCLUDE (k), t.item_id AS t_item_id, t.item_name AS t_item_name, t.maker AS t_maker, t.category AS t_category, t.price AS t_price, t.qty AS t_qty, t.weight_kg AS t_weight_kg, t.discount_rate AS t_discount_rate, t.created_at AS t_created_at, t.updated_at AS t_updated_at, t.name_raw AS t_name_raw, t.note AS t_note, t.is_active AS t_is_active, t.attrs AS t_attrs
    FROM s JOIN t ON s.k = t.k
    WHERE s.k IN (SELECT k FROM s GROUP BY k HAVING count(*) = 1)
      AND s.k IN (SELECT k FROM t GROUP BY k HAVING count(*) = 1)
), cells AS (
    SELECT key, unnest([
        struct_pack(column_name := 'item_id', source_value := item_id::VARCHAR, target_value := t_item_id::VARCHAR, same := (item_id IS NOT DISTINCT FROM t_item_id)),
        struct_pack(column_name := 'item_name', source_value := item_name::VARCHAR, target_value := t_item_name::VARCHAR, same := coalesce((item_name IS NULL AND t_item_name IS NULL) OR regexp_replace(item_name, '^\s+|\s+$', '', 'g') = regexp_replace(t_item_name, '^\s+|\s+$', '', 'g'), false)),
        struct_pack(column_name := 'maker', source_value := maker::VARCHAR, target_value := t_maker::VARCHAR, same := coalesce((maker IS NULL AND t_maker IS NULL) OR regexp_replace(maker, '^\s+|\s+$', '', 'g') = regexp_replace(t_maker, '^\s+|\s+$', '', 'g'), false)),
        struct_pack(column_name := 'category', source_value := category::VARCHAR, target_value := t_category::VARCHAR, same := coalesce((category IS NULL AND t_category IS NULL) OR regexp_replace(category, '^\s+|\s+$', '', 'g') = regexp_replace(t_category, '^\s+|\s+$', '', 'g'), false)),
        struct_pack(column_name := 'price', source_value := price::VARCHAR, target_value := t_price::VARCHAR, same := (price IS NOT DISTINCT FROM t_price)),
        struct_pack(column_name := 'qty', source_value := qty::VARCHAR, target_value := t_qty::VARCHAR, same := (qty IS NOT DISTINCT FROM t_qty)),
        struct_pack(column_name := 'weight_kg', source_value := CASE WHEN isnan(weight_kg) THEN 'NaN' ELSE weight_kg::VARCHAR END, target_value := CASE WHEN isnan(t_weight_kg) THEN 'NaN' ELSE t_weight_kg::VARCHAR END, same := (CASE WHEN weight_kg IS NULL AND t_weight_kg IS NULL THEN true WHEN weight_kg IS NULL OR t_weight_kg IS NULL THEN false WHEN isnan(weight_kg) OR isnan(t_weight_kg) THEN isnan(weight_kg) AND isnan(t_weight_kg) ELSE abs(weight_kg::DOUBLE - t_weight_kg::DOUBLE) <= 1e-9 END)),
        struct_pack(column_name := 'discount_rate', source_value := CASE WHEN isnan(discount_rate) THEN 'NaN' ELSE discount_rate::VARCHAR END, target_value := CASE WHEN isnan(t_discount_rate) THEN 'NaN' ELSE t_discount_rate::VARCHAR END, same := (CASE WHEN discount_rate IS NULL AND t_discount_rate IS NULL THEN true WHEN discount_rate IS NULL OR t_discount_rate IS NULL THEN false WHEN isnan(discount_rate) OR isnan(t_discount_rate) THEN isnan(discount_rate) AND isnan(t_discount_rate) ELSE abs(discount_rate::DOUBLE - t_discount_rate::DOUBLE) <= 1e-6 END)),
        struct_pack(column_name := 'created_at', source_value := strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), target_value := strftime(t_created_at, '%Y-%m-%d %H:%M:%S.%f'), same := (created_at IS NOT DISTINCT FROM t_created_at)),
        struct_pack(column_name := 'updated_at', source_value := strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%f'), target_value := strftime(timezone('UTC', t_updated_at), '%Y-%m-%d %H:%M:%S.%f'), same := (updated_at IS NOT DISTINCT FROM t_updated_at)),
        struct_pack(column_name := 'name_raw', source_value := lower(hex(name_raw)), target_value := lower(hex(t_name_raw)), same := (name_raw IS NOT DISTINCT FROM t_name_raw)),
        struct_pack(column_name := 'note', source_value := note::VARCHAR, target_value := t_note::VARCHAR, same := coalesce((note IS NULL AND t_note IS NULL) OR regexp_replace(note, '^\s+|\s+$', '', 'g') = regexp_replace(t_note, '^\s+|\s+$', '', 'g'), false)),
        struct_pack(column_name := 'is_active', source_value := is_active::VARCHAR, target_value := t_is_active::VARCHAR, same := (is_active IS NOT DISTINCT FROM t_is_active)),
        struct_pack(column_name := 'attrs', source_value := attrs::VARCHAR, target_value := t_attrs::VARCHAR, same := coalesce((attrs IS NULL AND t_attrs IS NULL) OR regexp_replace(attrs, '^\s+|\s+$', '', 'g') = regexp_replace(t_attrs, '^\s+|\s+$', '', 'g'), false))
    ]) AS c
    FROM single
)
SELECT key AS jan_code, c.column_name, c.source_value, c.target_value FROM cells WHERE NOT c.same
