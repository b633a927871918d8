-- Trusted transactions with the segment that their customer had when they happened.
-- with: customer_history
, events AS (
  SELECT CAST(id_transacao AS INTEGER) AS id_transacao, CAST(id_cliente AS INTEGER) AS id_cliente,
         valor, lower(regexp_replace(tipo, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS tipo, dt_transacao,
         coalesce(dt_transacao, _ingested_at) AS instant
  FROM kept WHERE valor IS NOT NULL AND valor <> 999999),
firsts AS (SELECT id_cliente, min(valido_de) AS first FROM customer_history GROUP BY id_cliente)
SELECT e.id_transacao, e.id_cliente, h.segmento, e.valor, e.tipo, e.dt_transacao, h.valido_de
FROM events e LEFT JOIN firsts f ON e.id_cliente = f.id_cliente
LEFT JOIN customer_history h ON h.id_cliente = e.id_cliente
  AND h.valido_de <= greatest(e.instant, f.first)
  AND (h.valido_ate IS NULL OR h.valido_ate > greatest(e.instant, f.first))
