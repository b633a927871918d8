-- Per load: new non-NULL source ids against the new keys (NULL key included) it adds.
WITH firsts AS (
  SELECT id_transacao, min(_ingested_at) AS first_load FROM transacoes GROUP BY id_transacao),
loads AS (SELECT DISTINCT _ingested_at FROM transacoes),
per_load AS (
  SELECT l._ingested_at,
         count(f.id_transacao) AS n_origem,
         count(f.first_load) AS n_processado
  FROM loads l LEFT JOIN firsts f ON f.first_load = l._ingested_at
  GROUP BY l._ingested_at)
SELECT _ingested_at, n_origem, n_processado, n_origem = n_processado AS passed FROM per_load
