-- reports_by_month: final query over the warehouse CTEs of warehouse.sql.
SELECT t.mes, count(*) AS qtd FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo)
GROUP BY t.mes ORDER BY t.mes
