-- Line keys delivered more than once, with twin line counts.
WITH k AS (SELECT NF01SEQUENCIA, NF02SEQUENCIA, count(*) AS copies FROM invoice_lines GROUP BY ALL HAVING count(*) > 1),
     d AS (SELECT DISTINCT * FROM invoice_lines)
SELECT k.NF01SEQUENCIA, k.NF02SEQUENCIA, k.copies,
       (SELECT count(DISTINCT o.NF02SEQUENCIA) FROM d o, d s
        WHERE s.NF01SEQUENCIA = k.NF01SEQUENCIA AND s.NF02SEQUENCIA = k.NF02SEQUENCIA
          AND o.NF01SEQUENCIA = s.NF01SEQUENCIA AND o.NF02SEQUENCIA <> s.NF02SEQUENCIA
          AND o.PACODIGO IS NOT DISTINCT FROM s.PACODIGO AND o.REPRCODIGO IS NOT DISTINCT FROM s.REPRCODIGO
          AND o.NF02MARCAFIM IS NOT DISTINCT FROM s.NF02MARCAFIM AND o.NF02VALOR IS NOT DISTINCT FROM s.NF02VALOR
          AND o.NF02QTDE IS NOT DISTINCT FROM s.NF02QTDE AND o.NF02VLRICMSST IS NOT DISTINCT FROM s.NF02VLRICMSST
          AND o.NF02VALORIPI IS NOT DISTINCT FROM s.NF02VALORIPI) AS twins
FROM k
