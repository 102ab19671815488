-- Vietnamese cells with the cleaned translation of their best cache entry, or their own text.
WITH cells AS (
    SELECT *, regexp_replace(cell_text, '^\s+|\s+$', '', 'g') AS key FROM sheet_cells
    WHERE cell_text IS NOT NULL AND trim(cell_text) <> ''
      AND regexp_matches(lower(nfc_normalize(cell_text)),
          '[đăâêôơưàáảãạằắẳẵặầấẩẫậèéẻẽẹềếểễệìíỉĩịòóỏõọồốổỗộờớởỡợùúủũụừứửữựỳýỷỹỵ]')
), best AS (
    SELECT regexp_replace(source_text, '^\s+|\s+$', '', 'g') AS key,
           arg_max(struct_pack(t := translation, s := source_text), (uses, translation, source_text)) AS e
    FROM translation_cache GROUP BY 1
), cleaned AS (
    SELECT key, e.s AS source_text, regexp_replace(e.t, '^\s+|\s+$', '', 'g') AS t0 FROM best
), c1 AS (
    SELECT *, CASE WHEN starts_with(t0, '「') AND ends_with(t0, '」') AND length(t0) >= 2 AND NOT contains(source_text, '「')
                   THEN substr(t0, 2, length(t0) - 2) ELSE t0 END AS t1 FROM cleaned
), c2 AS (
    SELECT key, regexp_replace(CASE WHEN NOT contains(source_text, '"') THEN regexp_replace(t1, '^"+|"+$', '', 'g') ELSE t1 END,
                               '^\s+|\s+$', '', 'g') AS t2 FROM c1
), usable AS (SELECT key, t2 FROM c2 WHERE t2 <> '' AND t2 <> key)
SELECT file_name, sheet_name, row_idx, col_idx, cell_text, coalesce(u.t2, cell_text) AS translated, u.t2 IS NOT NULL AS hit
FROM cells LEFT JOIN usable u ON u.key = cells.key
