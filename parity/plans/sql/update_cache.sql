-- The translation cache after a run with the stand-in service, entries used twice or more.
WITH seen AS (
    SELECT regexp_replace(cell_text, '^\s+|\s+$', '', 'g') AS key, count(*) AS n FROM sheet_cells
    WHERE cell_text IS NOT NULL AND trim(cell_text) <> ''
      AND regexp_matches(lower(nfc_normalize(cell_text)),
          '[đăâêôơưàáảãạằắẳẵặầấẩẫậèéẻẽẹềếểễệìíỉĩịòóỏõọồốổỗộờớởỡợùúủũụừứửữựỳýỷỹỵ]')
    GROUP BY 1
), best AS (
    SELECT regexp_replace(source_text, '^\s+|\s+$', '', 'g') AS key,
           arg_max(struct_pack(u := uses, t := translation, s := source_text), (uses, translation, source_text)) AS e
    FROM translation_cache GROUP BY 1
), c1 AS (
    SELECT key, e.u AS uses, e.s AS source_text, regexp_replace(e.t, '^\s+|\s+$', '', 'g') AS t0 FROM best
), c2 AS (
    SELECT *, CASE WHEN starts_with(t0, '「') AND ends_with(t0, '」') AND length(t0) >= 2 AND NOT contains(source_text, '「')
                   THEN substr(t0, 2, length(t0) - 2) ELSE t0 END AS t1 FROM c1
), entries AS (
    SELECT key, uses, regexp_replace(CASE WHEN NOT contains(source_text, '"') THEN regexp_replace(t1, '^"+|"+$', '', 'g') ELSE t1 END,
                                     '^\s+|\s+$', '', 'g') AS cleaned FROM c2
), usable AS (SELECT * FROM entries WHERE cleaned <> '' AND cleaned <> key),
merged AS (
    SELECT coalesce(s.key, u.key) AS key, s.n, u.uses, u.cleaned FROM seen s FULL OUTER JOIN usable u ON s.key = u.key
), decided AS (
    SELECT key,
           CASE WHEN cleaned IS NOT NULL THEN cleaned
                WHEN NOT regexp_matches(key, '[0-9]') THEN '[ja] ' || key END AS translation,
           CASE WHEN cleaned IS NOT NULL THEN coalesce(uses, 0) + coalesce(n, 0) ELSE n END AS uses
    FROM merged
)
SELECT key AS source_text, translation, uses::INTEGER AS uses FROM decided
WHERE translation IS NOT NULL AND uses >= 2
