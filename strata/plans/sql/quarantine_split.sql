-- Every kept transaction tagged with its side and reason.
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
       valor,
       lower(regexp_replace(tipo, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS tipo,
       CASE WHEN valor IS NULL OR valor = 999999 THEN 'rejeitada' ELSE 'confiavel' END AS lado,
       CASE WHEN valor IS NULL THEN 'valor_nulo'
            WHEN valor = 999999 THEN 'valor_sentinela_999999' END AS motivo_rejeicao,
       _ingested_at
FROM kept
