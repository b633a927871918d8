-- Quarantined rows and their exact amount per customer and rejection reason.
-- with: built_tables
SELECT id_cliente, motivo_rejeicao, count(*) AS n_linhas,
       coalesce(sum(CAST(valor AS DECIMAL(38,2))), 0)::DECIMAL(38,2) AS valor_total
FROM stg_transacoes_rejeitadas
GROUP BY id_cliente, motivo_rejeicao
