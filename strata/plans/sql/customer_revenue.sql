-- Fact rows and revenue for every customer id of the dimension.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_transacao
      ORDER BY _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST, valor ASC NULLS LAST,
               id_cliente ASC NULLS LAST, tipo ASC NULLS LAST, dt_transacao ASC NULLS LAST,
               descricao ASC NULLS LAST) AS rn
    FROM transacoes)
  WHERE rn = 1),
trusted AS (
  SELECT CAST(id_transacao AS INTEGER) AS id_transacao, CAST(id_cliente AS INTEGER) AS id_cliente,
         CAST(valor AS DOUBLE) AS valor,
         lower(regexp_replace(tipo, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS tipo
  FROM kept WHERE valor IS NOT NULL AND valor <> 999999),
customers AS (
  SELECT CAST(id_cliente AS INTEGER) AS id_cliente,
         lower(regexp_replace(segmento, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS segmento
  FROM clientes),
fact AS (
  SELECT t.id_transacao, t.id_cliente, c.segmento, t.valor, t.tipo
  FROM trusted t LEFT JOIN customers c ON t.id_cliente = c.id_cliente),
dim_ids AS (
  SELECT DISTINCT c.id_cliente FROM customers c
  LEFT JOIN (SELECT CAST(id_cliente AS INTEGER) AS id_cliente FROM cartao) k
    ON c.id_cliente = k.id_cliente
  WHERE c.id_cliente IS NOT NULL),
per_customer AS (
  SELECT id_cliente, count(*) AS n, sum(CAST(valor AS DECIMAL(38,2))) AS s
  FROM fact GROUP BY id_cliente)
SELECT d.id_cliente, coalesce(p.n, 0) AS n_transacoes,
       CAST(coalesce(p.s, 0) AS DECIMAL(38,2)) AS receita
FROM dim_ids d LEFT JOIN per_customer p ON d.id_cliente = p.id_cliente
