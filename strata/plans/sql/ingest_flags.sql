-- Every raw transaction with the first arrival flag that holds on its amount.
SELECT id_transacao, id_cliente, valor, tipo, dt_transacao, descricao, _ingested_at, _source_file,
       CASE WHEN valor IS NULL THEN 'valor_nulo'
            WHEN valor = 999999 THEN 'valor_sentinela_999999'
            WHEN valor = 0 THEN 'valor_zero'
            WHEN valor < 0 THEN 'valor_negativo' END AS flag
FROM transacoes
