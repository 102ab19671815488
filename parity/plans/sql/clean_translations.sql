-- Translations trimmed and stripped of one enclosing 「」 pair and enclosing quotes.
WITH a AS (SELECT source_text, translation, trim(translation) AS t FROM translation_cache),
     b AS (SELECT *, CASE WHEN starts_with(t, '「') AND ends_with(t, '」') AND length(t) >= 2
                               AND NOT contains(source_text, '「') THEN substr(t, 2, length(t) - 2) ELSE t END AS u FROM a)
SELECT source_text, translation,
       trim(CASE WHEN NOT contains(source_text, '"') THEN regexp_replace(u, '^"+|"+$', '', 'g') ELSE u END) AS cleaned
FROM b
