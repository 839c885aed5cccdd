-- top_states: final query over the warehouse CTEs of warehouse.sql.
SELECT l.estado, count(*) AS qtd FROM fato_avistamento f JOIN dim_local l USING (sk_local)
WHERE l.pais = 'us' AND l.estado IS NOT NULL GROUP BY l.estado ORDER BY qtd DESC, l.estado LIMIT 15
