-- Amounts at or above 50000 split into repeated-digit placeholders and legitimate amounts.
WITH large AS (
  SELECT valor,
         CASE WHEN regexp_matches(
                regexp_replace(regexp_replace(CAST(CAST(valor AS DECIMAL(38,10)) AS VARCHAR),
                                              '(\.\d*?)0+$', '\1'), '\.$', ''),
                '^(0{5,}|1{5,}|2{5,}|3{5,}|4{5,}|5{5,}|6{5,}|7{5,}|8{5,}|9{5,})(\.0+|\.1+|\.2+|\.3+|\.4+|\.5+|\.6+|\.7+|\.8+|\.9+)?$')
              THEN 'placeholder' ELSE 'legitimate' END AS classe
  FROM transacoes WHERE valor >= 50000)
SELECT classe, count(*) AS n_linhas, CAST(sum(CAST(valor AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS valor_total,
       count(DISTINCT valor) AS n_valores, min(valor) AS valor_min, max(valor) AS valor_max
FROM large GROUP BY classe
