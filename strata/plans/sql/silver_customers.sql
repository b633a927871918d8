-- Typed customers: every row kept, segment trimmed of Unicode spaces and lower-cased,
-- score rounded half to even.
SELECT CAST(id_cliente AS INTEGER) AS id_cliente,
       lower(regexp_replace(segmento, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS segmento,
       CAST(round_even(score_credito, 0) AS INTEGER) AS score_credito,
       _ingested_at
FROM clientes
