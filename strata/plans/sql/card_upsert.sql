-- Current bill per holder: latest load wins, ties by bill then days overdue, NULLs last.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY id_cliente
           ORDER BY _ingested_at DESC, valor_fatura ASC NULLS LAST, dias_atraso ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id_cliente) AS n_versoes
  FROM cartao WHERE id_cliente IS NOT NULL)
SELECT CAST(id_cliente AS INTEGER) AS id_cliente, CAST(valor_fatura AS DOUBLE) AS valor_fatura,
       CAST(dias_atraso AS INTEGER) AS dias_atraso, _ingested_at, n_versoes
FROM ranked WHERE rn = 1
