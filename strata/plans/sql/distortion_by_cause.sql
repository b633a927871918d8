-- Rows and amount removed, as duplicate copies, the kept sentinel and kept NULL amounts.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_transacao
      ORDER BY _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST, valor ASC NULLS LAST,
               id_cliente ASC NULLS LAST, tipo ASC NULLS LAST, dt_transacao ASC NULLS LAST,
               descricao ASC NULLS LAST) AS rn
    FROM transacoes)
  WHERE rn = 1),
trusted AS (SELECT * FROM kept WHERE valor IS NOT NULL AND valor <> 999999),
r AS (SELECT count(*) AS n, coalesce(sum(CAST(valor AS DECIMAL(38,2))), 0) AS s FROM transacoes),
k AS (SELECT count(*) AS n, coalesce(sum(CAST(valor AS DECIMAL(38,2))), 0) AS s FROM kept)
SELECT 'duplicata' AS causa, r.n - k.n AS n_linhas, CAST(r.s - k.s AS DECIMAL(38,2)) AS valor_removido
FROM r, k
UNION ALL
SELECT 'sentinela_999999', count(*), CAST(coalesce(sum(CAST(valor AS DECIMAL(38,2))), 0) AS DECIMAL(38,2))
FROM kept WHERE valor = 999999
UNION ALL
SELECT 'valor_nulo', count(*), CAST(0 AS DECIMAL(38,2)) FROM kept WHERE valor IS NULL
