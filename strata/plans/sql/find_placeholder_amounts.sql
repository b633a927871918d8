-- Amounts that occur at least 20 times as often as those within 50.00 of them.
-- with: built_tables
, rows_in_cents AS (
  SELECT CAST(CAST(valor AS DECIMAL(18, 2)) * 100 AS BIGINT) AS cents, id_cliente
  FROM typed WHERE valor IS NOT NULL),
amounts AS (
  SELECT cents, count(*) AS n, count(DISTINCT id_cliente) AS n_clientes
  FROM rows_in_cents GROUP BY cents),
compared AS (
  SELECT *, coalesce(sum(n) OVER (ORDER BY cents RANGE BETWEEN 5000 PRECEDING AND 5000 FOLLOWING), 0)
            - n AS near
  FROM amounts)
SELECT cents / 100.0::DOUBLE AS valor, n AS n_transacoes, near / 10000.0::DOUBLE AS esperado, n_clientes
FROM compared WHERE n >= 10 AND n * 500 >= near
