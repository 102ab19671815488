-- One answer of the stand-in service per distinct trimmed Vietnamese cell text.
WITH v AS (
    SELECT DISTINCT regexp_replace(cell_text, '^\s+|\s+$', '', 'g') AS value FROM sheet_cells
    WHERE cell_text IS NOT NULL AND trim(cell_text) <> ''
      AND regexp_matches(lower(nfc_normalize(cell_text)),
          '[đăâêôơưàáảãạằắẳẵặầấẩẫậèéẻẽẹềếểễệìíỉĩịòóỏõọồốổỗộờớởỡợùúủũụừứửữựỳýỷỹỵ]')
)
SELECT value, CASE WHEN regexp_matches(value, '[0-9]') THEN NULL ELSE '[ja] ' || value END AS answer,
       NOT regexp_matches(value, '[0-9]') AS ok
FROM v
