-- Every raw transaction, the 999999 placeholder replaced by NULL.
SELECT id_transacao, id_cliente,
       CASE WHEN valor = 999999 THEN NULL ELSE valor END AS valor,
       valor AS valor_original, tipo, dt_transacao, descricao, _ingested_at, _source_file
FROM transacoes
