-- reports_by_weekday: final query over the warehouse CTEs of warehouse.sql.
SELECT CAST(isodow(t.data_completa) AS INTEGER) AS dia, t.dia_semana, count(*) AS qtd
FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) GROUP BY 1, 2 ORDER BY 1
