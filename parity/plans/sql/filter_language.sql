-- Cells whose text (in NFC) is non-blank and holds a Vietnamese letter.
SELECT file_name, sheet_name, row_idx, col_idx, cell_text FROM sheet_cells
WHERE cell_text IS NOT NULL AND trim(cell_text) <> ''
  AND regexp_matches(lower(nfc_normalize(cell_text)),
      '[đăâêôơưàáảãạằắẳẵặầấẩẫậèéẻẽẹềếểễệìíỉĩịòóỏõọồốổỗộờớởỡợùúủũụừứửữựỳýỷỹỵ]')
