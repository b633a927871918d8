-- Values held by two or more rows in a column declared unique.
-- with: built_tables
, vals AS (
  SELECT 'stg_clientes' AS table_name, 'id_cliente' AS column_name, id_cliente AS value FROM stg_clientes
  UNION ALL SELECT 'stg_cartao', 'id_cliente', id_cliente FROM stg_cartao
  UNION ALL SELECT 'stg_transacoes', 'id_transacao', id_transacao FROM stg_transacoes
  UNION ALL SELECT 'fct_transacoes', 'id_transacao', id_transacao FROM fct_transacoes
  UNION ALL SELECT 'dim_clientes', 'id_cliente', id_cliente FROM dim_clientes)
SELECT table_name, column_name, value, count(*) AS n_records
FROM vals WHERE value IS NOT NULL
GROUP BY table_name, column_name, value HAVING count(*) > 1
