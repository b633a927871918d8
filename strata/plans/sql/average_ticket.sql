-- Mean amount of the trusted transactions.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_transacao
      ORDER BY _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST, valor ASC NULLS LAST,
               id_cliente ASC NULLS LAST, tipo ASC NULLS LAST, dt_transacao ASC NULLS LAST,
               descricao ASC NULLS LAST) AS rn
    FROM transacoes)
  WHERE rn = 1),
trusted AS (SELECT * FROM kept WHERE valor IS NOT NULL AND valor <> 999999)
SELECT count(*) AS n_confiavel,
       CAST(coalesce(sum(CAST(valor AS DECIMAL(38,2))), 0) AS DECIMAL(38,2)) AS receita_confiavel,
       CASE WHEN count(*) > 0
            THEN CAST(sum(CAST(valor AS DECIMAL(38,2))) AS DOUBLE) / count(*) END AS ticket_medio
FROM trusted
