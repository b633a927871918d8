-- Typed customer scores outside 0 to 1000, per id and score.
-- with: built_tables
SELECT id_cliente, score_credito, count(*) AS n_records
FROM stg_clientes
WHERE score_credito IS NOT NULL AND (score_credito < 0 OR score_credito > 1000)
GROUP BY id_cliente, score_credito
