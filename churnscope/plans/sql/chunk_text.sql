WITH w AS (
  SELECT doc_id, s AS start, substring(content, s + 1, 800) AS text
  FROM kb_documents, range(0, length(content), 650) AS t(s)
  WHERE length(content) > 0)
SELECT doc_id, start, text FROM w WHERE regexp_matches(text, '[^\s\x1c-\x1f\xa0\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}\x{1680}]')
