-- reports_by_airport_type: final query over the warehouse CTEs of warehouse.sql.
SELECT a.tipo_aeroporto, count(*) AS qtd FROM fato_avistamento f JOIN dim_aeroporto a USING (sk_aeroporto)
GROUP BY 1 ORDER BY qtd DESC, 1
