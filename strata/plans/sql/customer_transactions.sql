-- Every fact row of customer 100007.
-- with: built_tables
SELECT id_transacao, valor, tipo FROM fct_transacoes WHERE id_cliente = 100007
