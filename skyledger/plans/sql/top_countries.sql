-- top_countries: final query over the warehouse CTEs of warehouse.sql.
SELECT l.pais, count(*) AS qtd FROM fato_avistamento f JOIN dim_local l USING (sk_local)
WHERE l.pais IS NOT NULL GROUP BY l.pais ORDER BY qtd DESC, l.pais LIMIT 10
