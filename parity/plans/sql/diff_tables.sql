-- Keyed diff of stock_src against stock_dst on the trimmed jan_code, in DuckDB.
WITH s AS (
    SELECT regexp_replace(jan_code, '^\s+|\s+$', '', 'g') AS k, * FROM stock_src
), t AS (
    SELECT regexp_replace(jan_code, '^\s+|\s+$', '', 'g') AS k, * FROM stock_dst
), sc AS (
    SELECT k, count(*) AS n FROM s GROUP BY k
), tc AS (
    SELECT k, count(*) AS n FROM t GROUP BY k
), keys AS (
    SELECT coalesce(sc.k, tc.k) AS k, coalesce(sc.n, 0) AS n_source, coalesce(tc.n, 0) AS n_target
    FROM sc FULL OUTER JOIN tc ON sc.k = tc.k
), single AS (
    SELECT keys.k, s.* EXCLUDE (k), t.item_id AS t_item_id, t.item_name AS t_item_name,
           t.maker AS t_maker, t.category AS t_category, t.price AS t_price, t.qty AS t_qty,
           t.weight_kg AS t_weight_kg, t.discount_rate AS t_discount_rate,
           t.created_at AS t_created_at, t.updated_at AS t_updated_at, t.name_raw AS t_name_raw,
           t.note AS t_note, t.is_active AS t_is_active, t.attrs AS t_attrs
    FROM keys JOIN s ON s.k = keys.k JOIN t ON t.k = keys.k
    WHERE keys.n_source = 1 AND keys.n_target = 1
), fields AS (
    SELECT k, list_filter([
        CASE WHEN item_id IS DISTINCT FROM t_item_id THEN 'item_id' END,
        CASE WHEN NOT coalesce((item_name IS NULL AND t_item_name IS NULL) OR regexp_replace(item_name, '^\s+|\s+$', '', 'g') = regexp_replace(t_item_name, '^\s+|\s+$', '', 'g'), false) THEN 'item_name' END,
        CASE WHEN NOT coalesce((maker IS NULL AND t_maker IS NULL) OR regexp_replace(maker, '^\s+|\s+$', '', 'g') = regexp_replace(t_maker, '^\s+|\s+$', '', 'g'), false) THEN 'maker' END,
        CASE WHEN NOT coalesce((category IS NULL AND t_category IS NULL) OR regexp_replace(category, '^\s+|\s+$', '', 'g') = regexp_replace(t_category, '^\s+|\s+$', '', 'g'), false) THEN 'category' END,
        CASE WHEN price IS DISTINCT FROM t_price THEN 'price' END,
        CASE WHEN qty IS DISTINCT FROM t_qty THEN 'qty' END,
        CASE WHEN NOT (CASE WHEN weight_kg IS NULL AND t_weight_kg IS NULL THEN true
                            WHEN weight_kg IS NULL OR t_weight_kg IS NULL THEN false
                            WHEN isnan(weight_kg) OR isnan(t_weight_kg) THEN isnan(weight_kg) AND isnan(t_weight_kg)
                            ELSE abs(weight_kg - t_weight_kg) <= 1e-9 END) THEN 'weight_kg' END,
        CASE WHEN NOT (CASE WHEN discount_rate IS NULL AND t_discount_rate IS NULL THEN true
                            WHEN discount_rate IS NULL OR t_discount_rate IS NULL THEN false
                            WHEN isnan(discount_rate) OR isnan(t_discount_rate) THEN isnan(discount_rate) AND isnan(t_discount_rate)
                            ELSE abs(discount_rate::DOUBLE - t_discount_rate::DOUBLE) <= 1e-6 END) THEN 'discount_rate' END,
        CASE WHEN created_at IS DISTINCT FROM t_created_at THEN 'created_at' END,
        CASE WHEN updated_at IS DISTINCT FROM t_updated_at THEN 'updated_at' END,
        CASE WHEN name_raw IS DISTINCT FROM t_name_raw THEN 'name_raw' END,
        CASE WHEN NOT coalesce((note IS NULL AND t_note IS NULL) OR regexp_replace(note, '^\s+|\s+$', '', 'g') = regexp_replace(t_note, '^\s+|\s+$', '', 'g'), false) THEN 'note' END,
        CASE WHEN is_active IS DISTINCT FROM t_is_active THEN 'is_active' END,
        CASE WHEN NOT coalesce((attrs IS NULL AND t_attrs IS NULL) OR regexp_replace(attrs, '^\s+|\s+$', '', 'g') = regexp_replace(t_attrs, '^\s+|\s+$', '', 'g'), false) THEN 'attrs' END
    ], lambda x: x IS NOT NULL) AS diff_fields
    FROM single
)
SELECT keys.k AS jan_code,
       CASE WHEN keys.n_source > 1 OR keys.n_target > 1 THEN 'duplicate_key'
            WHEN keys.n_target = 0 THEN 'missing_in_target'
            WHEN keys.n_source = 0 THEN 'missing_in_source'
            ELSE 'changed' END AS status,
       CASE WHEN keys.n_source = 1 AND keys.n_target = 1 THEN fields.diff_fields ELSE [] END AS diff_fields,
       keys.n_source, keys.n_target
FROM keys LEFT JOIN fields ON fields.k = keys.k
WHERE keys.n_source <> 1 OR keys.n_target <> 1 OR len(fields.diff_fields) > 0
