-- Values outside the declared domain of each accepted-values check.
-- with: built_tables
, vals AS (
  SELECT 'stg_clientes' AS table_name, 'segmento' AS column_name, segmento AS value FROM stg_clientes
  WHERE segmento NOT IN ('pj', 'varejo', 'alta_renda')
  UNION ALL SELECT 'dim_clientes', 'segmento', segmento FROM dim_clientes
  WHERE segmento NOT IN ('pj', 'varejo', 'alta_renda')
  UNION ALL SELECT 'fct_transacoes', 'segmento', segmento FROM fct_transacoes
  WHERE segmento NOT IN ('pj', 'varejo', 'alta_renda')
  UNION ALL SELECT 'stg_cartao', 'dias_atraso', CAST(dias_atraso AS VARCHAR) FROM stg_cartao
  WHERE dias_atraso NOT IN (0, 5, 10, 30, 60)
  UNION ALL SELECT 'stg_transacoes', 'tipo', tipo FROM stg_transacoes
  WHERE tipo NOT IN ('credito', 'debito')
  UNION ALL SELECT 'fct_transacoes', 'tipo', tipo FROM fct_transacoes
  WHERE tipo NOT IN ('credito', 'debito')
  UNION ALL SELECT 'stg_transacoes_rejeitadas', 'motivo_rejeicao', motivo_rejeicao
  FROM stg_transacoes_rejeitadas
  WHERE motivo_rejeicao NOT IN ('valor_nulo', 'valor_sentinela_999999'))
SELECT table_name, column_name, value, count(*) AS n_records
FROM vals GROUP BY table_name, column_name, value
