-- Every raw segment and type label with its normalised form, domain membership and rows.
WITH labels AS (
  SELECT 'clientes' AS table_name, 'segmento' AS column_name, segmento AS rotulo, count(*) AS n_linhas
  FROM clientes GROUP BY segmento
  UNION ALL
  SELECT 'transacoes', 'tipo', tipo, count(*) FROM transacoes GROUP BY tipo),
normalised AS (
  SELECT *, lower(regexp_replace(rotulo, '^\p{Zs}+|\p{Zs}+\z', '', 'g')) AS rotulo_normalizado
  FROM labels)
SELECT table_name, column_name, rotulo, rotulo_normalizado,
       coalesce(CASE WHEN column_name = 'segmento'
                     THEN rotulo_normalizado IN ('pj', 'varejo', 'alta_renda')
                     ELSE rotulo_normalizado IN ('credito', 'debito') END, false) AS no_dominio,
       n_linhas
FROM normalised
