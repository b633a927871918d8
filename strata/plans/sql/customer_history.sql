-- Every version of a customer's segment and score with its period of validity.
-- with: built_tables
, states AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT CAST(id_cliente AS INTEGER) AS id_cliente,
           lower(regexp_replace(segmento, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS segmento,
           CAST(round_even(score_credito, 0) AS INTEGER) AS score_credito, _ingested_at,
           row_number() OVER (PARTITION BY id_cliente, _ingested_at
                              ORDER BY clientes.segmento ASC NULLS LAST,
                                       clientes.score_credito ASC NULLS LAST) AS rn
    FROM clientes WHERE id_cliente IS NOT NULL)
  WHERE rn = 1),
marked AS (
  SELECT *, row_number() OVER w AS nth,
         lag(segmento) OVER w IS DISTINCT FROM segmento
         OR lag(score_credito) OVER w IS DISTINCT FROM score_credito AS changed
  FROM states WINDOW w AS (PARTITION BY id_cliente ORDER BY _ingested_at)),
customer_history AS (
  SELECT id_cliente, segmento, score_credito, _ingested_at AS valido_de,
         lead(_ingested_at) OVER (PARTITION BY id_cliente ORDER BY _ingested_at) AS valido_ate
  FROM marked WHERE nth = 1 OR changed)
