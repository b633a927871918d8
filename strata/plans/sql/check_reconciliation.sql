-- One row when distinct source ids differ from trusted plus quarantined rows.
-- with: built_tables
, counts AS (
  SELECT (SELECT count(DISTINCT id_transacao) FROM transacoes) AS n_origem,
         (SELECT count(*) FROM stg_transacoes) + (SELECT count(*) FROM stg_transacoes_rejeitadas)
           AS n_processado)
SELECT n_origem, n_processado FROM counts WHERE n_origem <> n_processado
