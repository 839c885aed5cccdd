-- reports_by_shape: final query over the warehouse CTEs of warehouse.sql.
SELECT d.shape_normalizado, d.grupo_formato, count(*) AS qtd FROM fato_avistamento f JOIN dim_formato d USING (sk_formato)
GROUP BY 1, 2 ORDER BY qtd DESC, 1, 2
