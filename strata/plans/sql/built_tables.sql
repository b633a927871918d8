-- The six Silver and Gold tables as common table expressions, for the check queries.
WITH stg_clientes AS (
  SELECT CAST(id_cliente AS INTEGER) AS id_cliente,
         lower(regexp_replace(segmento, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS segmento,
         CAST(round_even(score_credito, 0) AS INTEGER) AS score_credito, _ingested_at
  FROM clientes),
stg_cartao AS (
  SELECT CAST(id_cliente AS INTEGER) AS id_cliente, CAST(valor_fatura AS DOUBLE) AS valor_fatura,
         CAST(dias_atraso AS INTEGER) AS dias_atraso, _ingested_at
  FROM cartao),
kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_transacao
      ORDER BY _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST, valor ASC NULLS LAST,
               id_cliente ASC NULLS LAST, tipo ASC NULLS LAST, dt_transacao ASC NULLS LAST,
               descricao ASC NULLS LAST) AS rn
    FROM transacoes)
  WHERE rn = 1),
typed AS (
  SELECT CAST(id_transacao AS INTEGER) AS id_transacao, CAST(id_cliente AS INTEGER) AS id_cliente,
         CAST(valor AS DOUBLE) AS valor,
         lower(regexp_replace(tipo, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS tipo,
         CASE WHEN valor IS NULL THEN 'valor_nulo'
              WHEN valor = 999999 THEN 'valor_sentinela_999999' END AS motivo_rejeicao,
         _ingested_at
  FROM kept),
stg_transacoes AS (
  SELECT id_transacao, id_cliente, valor, tipo, _ingested_at FROM typed
  WHERE motivo_rejeicao IS NULL),
stg_transacoes_rejeitadas AS (
  SELECT id_transacao, id_cliente, valor, tipo, motivo_rejeicao, _ingested_at FROM typed
  WHERE motivo_rejeicao IS NOT NULL),
fct_transacoes AS (
  SELECT t.id_transacao, t.id_cliente, c.segmento, t.valor, t.tipo
  FROM stg_transacoes t LEFT JOIN stg_clientes c ON t.id_cliente = c.id_cliente),
dim_clientes AS (
  SELECT c.id_cliente, c.segmento, c.score_credito, k.valor_fatura, k.dias_atraso
  FROM stg_clientes c LEFT JOIN stg_cartao k ON c.id_cliente = k.id_cliente)
