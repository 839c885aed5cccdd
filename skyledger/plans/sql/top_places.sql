-- top_places: final query over the warehouse CTEs of warehouse.sql.
, c AS (SELECT sk_local, count(*) AS qtd FROM fato_avistamento GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY c.qtd DESC, l.cidade, l.estado, l.pais) AS INTEGER) AS posicao, c.sk_local, l.cidade, l.estado, l.pais, l.regiao, c.qtd
FROM c JOIN dim_local l USING (sk_local) ORDER BY posicao LIMIT 20
