-- NULL rows for each declared not-null check.
-- with: built_tables
, counts AS (
  SELECT 'stg_clientes' AS table_name, 'id_cliente' AS column_name, count(*) FILTER (WHERE id_cliente IS NULL) AS n_null FROM stg_clientes
  UNION ALL SELECT 'stg_clientes', 'segmento', count(*) FILTER (WHERE segmento IS NULL) FROM stg_clientes
  UNION ALL SELECT 'stg_clientes', 'score_credito', count(*) FILTER (WHERE score_credito IS NULL) FROM stg_clientes
  UNION ALL SELECT 'stg_cartao', 'id_cliente', count(*) FILTER (WHERE id_cliente IS NULL) FROM stg_cartao
  UNION ALL SELECT 'stg_cartao', 'dias_atraso', count(*) FILTER (WHERE dias_atraso IS NULL) FROM stg_cartao
  UNION ALL SELECT 'stg_transacoes', 'id_transacao', count(*) FILTER (WHERE id_transacao IS NULL) FROM stg_transacoes
  UNION ALL SELECT 'stg_transacoes', 'id_cliente', count(*) FILTER (WHERE id_cliente IS NULL) FROM stg_transacoes
  UNION ALL SELECT 'stg_transacoes', 'valor', count(*) FILTER (WHERE valor IS NULL) FROM stg_transacoes
  UNION ALL SELECT 'stg_transacoes', 'tipo', count(*) FILTER (WHERE tipo IS NULL) FROM stg_transacoes
  UNION ALL SELECT 'stg_transacoes_rejeitadas', 'motivo_rejeicao', count(*) FILTER (WHERE motivo_rejeicao IS NULL) FROM stg_transacoes_rejeitadas
  UNION ALL SELECT 'fct_transacoes', 'id_transacao', count(*) FILTER (WHERE id_transacao IS NULL) FROM fct_transacoes
  UNION ALL SELECT 'fct_transacoes', 'id_cliente', count(*) FILTER (WHERE id_cliente IS NULL) FROM fct_transacoes
  UNION ALL SELECT 'fct_transacoes', 'valor', count(*) FILTER (WHERE valor IS NULL) FROM fct_transacoes
  UNION ALL SELECT 'dim_clientes', 'id_cliente', count(*) FILTER (WHERE id_cliente IS NULL) FROM dim_clientes
  UNION ALL SELECT 'dim_clientes', 'segmento', count(*) FILTER (WHERE segmento IS NULL) FROM dim_clientes)
SELECT table_name, column_name, n_null, n_null = 0 AS passed FROM counts
