-- The kept raw row of every transaction id: earliest load, then payload ascending, NULLs last.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id_transacao
    ORDER BY _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST, valor ASC NULLS LAST,
             id_cliente ASC NULLS LAST, tipo ASC NULLS LAST, dt_transacao ASC NULLS LAST,
             descricao ASC NULLS LAST) AS rn
  FROM transacoes)
WHERE rn = 1
