-- Child customer ids with no parent customer, for the three declared relationships.
-- with: built_tables
, pairs AS (
  SELECT 'stg_cartao' AS child_table, 'stg_clientes' AS parent_table, id_cliente AS value
  FROM stg_cartao
  WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id_cliente FROM stg_clientes WHERE id_cliente IS NOT NULL)
  UNION ALL
  SELECT 'stg_transacoes', 'stg_clientes', id_cliente FROM stg_transacoes
  WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id_cliente FROM stg_clientes WHERE id_cliente IS NOT NULL)
  UNION ALL
  SELECT 'fct_transacoes', 'dim_clientes', id_cliente FROM fct_transacoes
  WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id_cliente FROM dim_clientes WHERE id_cliente IS NOT NULL))
SELECT child_table, parent_table, value, count(*) AS n_records
FROM pairs GROUP BY child_table, parent_table, value
