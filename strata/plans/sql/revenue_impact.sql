-- Raw against trusted rows and revenue, their difference and the inflation.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_transacao
      ORDER BY _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST, valor ASC NULLS LAST,
               id_cliente ASC NULLS LAST, tipo ASC NULLS LAST, dt_transacao ASC NULLS LAST,
               descricao ASC NULLS LAST) AS rn
    FROM transacoes)
  WHERE rn = 1),
trusted AS (SELECT * FROM kept WHERE valor IS NOT NULL AND valor <> 999999),
r AS (SELECT count(*) AS n, coalesce(sum(CAST(valor AS DECIMAL(38,2))), 0) AS s FROM transacoes),
t AS (SELECT count(*) AS n, coalesce(sum(CAST(valor AS DECIMAL(38,2))), 0) AS s FROM trusted)
SELECT r.n AS n_bruto, CAST(r.s AS DECIMAL(38,2)) AS receita_bruta, t.n AS n_confiavel,
       CAST(t.s AS DECIMAL(38,2)) AS receita_confiavel,
       CAST(r.s - t.s AS DECIMAL(38,2)) AS distorcao,
       CASE WHEN t.s <> 0 THEN CAST(r.s - t.s AS DOUBLE) / CAST(t.s AS DOUBLE) END AS inflacao
FROM r, t
