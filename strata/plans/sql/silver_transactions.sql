-- Trusted transactions: kept rows whose amount is neither NULL nor exactly 999999.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_transacao
      ORDER BY _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST, valor ASC NULLS LAST,
               id_cliente ASC NULLS LAST, tipo ASC NULLS LAST, dt_transacao ASC NULLS LAST,
               descricao ASC NULLS LAST) AS rn
    FROM transacoes)
  WHERE rn = 1)
SELECT CAST(id_transacao AS INTEGER) AS id_transacao,
       CAST(id_cliente AS INTEGER) AS id_cliente,
       CAST(valor AS DOUBLE) AS valor,
       lower(regexp_replace(tipo, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS tipo,
       _ingested_at
FROM kept
WHERE valor IS NOT NULL AND valor <> 999999
