-- Typed card bills: every row kept.
SELECT CAST(id_cliente AS INTEGER) AS id_cliente,
       CAST(valor_fatura AS DOUBLE) AS valor_fatura,
       CAST(dias_atraso AS INTEGER) AS dias_atraso,
       _ingested_at
FROM cartao
