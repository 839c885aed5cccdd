-- reports_by_hour: final query over the warehouse CTEs of warehouse.sql.
SELECT t.hora, count(*) AS qtd FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo)
WHERE t.hora IS NOT NULL GROUP BY t.hora ORDER BY t.hora
