-- Rejections per load of the kept transactions, with the growth alert at threshold 0.2.
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_transacao
      ORDER BY _ingested_at ASC NULLS LAST, _source_file ASC NULLS LAST, valor ASC NULLS LAST,
               id_cliente ASC NULLS LAST, tipo ASC NULLS LAST, dt_transacao ASC NULLS LAST,
               descricao ASC NULLS LAST) AS rn
    FROM transacoes)
  WHERE rn = 1),
rates AS (
  SELECT _ingested_at, count(*) AS n_total,
         count(*) FILTER (WHERE valor IS NULL OR valor = 999999) AS n_rejeitadas,
         CAST(count(*) FILTER (WHERE valor IS NULL OR valor = 999999) AS DOUBLE) / count(*) AS taxa
  FROM kept GROUP BY _ingested_at)
SELECT _ingested_at, n_total, n_rejeitadas, taxa,
       coalesce(taxa > lag(taxa) OVER (ORDER BY _ingested_at) * 1.2, false) AS alerta
FROM rates
