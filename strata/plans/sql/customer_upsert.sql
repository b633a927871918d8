-- Current row per customer id: latest load wins, ties by raw segment then score, NULLs last.
WITH ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY id_cliente
           ORDER BY _ingested_at DESC, segmento ASC NULLS LAST, score_credito ASC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY id_cliente) AS n_versoes
  FROM clientes WHERE id_cliente IS NOT NULL)
SELECT CAST(id_cliente AS INTEGER) AS id_cliente,
       lower(regexp_replace(segmento, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS segmento,
       CAST(round_even(score_credito, 0) AS INTEGER) AS score_credito,
       _ingested_at, n_versoes
FROM ranked WHERE rn = 1
