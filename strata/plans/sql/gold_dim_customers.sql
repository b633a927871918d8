-- Typed customers left-joined to the typed card bills.
WITH customers AS (
  SELECT CAST(id_cliente AS INTEGER) AS id_cliente,
         lower(regexp_replace(segmento, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS segmento,
         CAST(round_even(score_credito, 0) AS INTEGER) AS score_credito
  FROM clientes),
cards AS (
  SELECT CAST(id_cliente AS INTEGER) AS id_cliente, CAST(valor_fatura AS DOUBLE) AS valor_fatura,
         CAST(dias_atraso AS INTEGER) AS dias_atraso
  FROM cartao)
SELECT c.id_cliente, c.segmento, c.score_credito, k.valor_fatura, k.dias_atraso
FROM customers c LEFT JOIN cards k ON c.id_cliente = k.id_cliente
