-- Open lines: no end mark, or 'Nao' ignoring case, accents and trailing spaces.
SELECT NF01SEQUENCIA, NF02SEQUENCIA, NF02MARCAFIM FROM invoice_lines
WHERE NF02MARCAFIM IS NULL OR lower(strip_accents(rtrim(NF02MARCAFIM))) = 'nao'
