-- Every repeated transaction id with its copies and the amount counted more than once.
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY id_transacao
      ORDER BY _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST, valor ASC NULLS LAST,
               id_cliente ASC NULLS LAST, tipo ASC NULLS LAST, dt_transacao ASC NULLS LAST,
               descricao ASC NULLS LAST) AS rn
  FROM transacoes)
SELECT CAST(id_transacao AS BIGINT) AS id_transacao, count(*) AS n_copias,
       count(*) - 1 AS n_excedentes,
       CAST(coalesce(sum(CASE WHEN rn > 1 THEN CAST(valor AS DECIMAL(38,2)) END), 0)
            AS DECIMAL(38,2)) AS valor_duplicado,
       count(DISTINCT row(id_cliente, valor, tipo, dt_transacao, descricao)) = 1 AS identicas,
       count(DISTINCT _ingested_at) AS n_cargas
FROM ranked
GROUP BY id_transacao
HAVING count(*) >= 2
