-- Raw against trusted rows and revenue for every load.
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
r AS (SELECT _ingested_at, count(*) AS n, coalesce(sum(CAST(valor AS DECIMAL(38,2))), 0) AS s
      FROM transacoes GROUP BY _ingested_at),
t AS (SELECT _ingested_at, count(*) AS n, coalesce(sum(CAST(valor AS DECIMAL(38,2))), 0) AS s
      FROM trusted GROUP BY _ingested_at)
SELECT r._ingested_at, r.n AS n_bruto, CAST(r.s AS DECIMAL(38,2)) AS receita_bruta,
       coalesce(t.n, 0) AS n_confiavel, CAST(coalesce(t.s, 0) AS DECIMAL(38,2)) AS receita_confiavel,
       CAST(r.s - coalesce(t.s, 0) AS DECIMAL(38,2)) AS distorcao
FROM r LEFT JOIN t ON r._ingested_at = t._ingested_at
