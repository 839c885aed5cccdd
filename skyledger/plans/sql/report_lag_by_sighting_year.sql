-- report_lag_by_sighting_year: final query over the warehouse CTEs of warehouse.sql.
SELECT t.ano, count(*) AS n, CAST(quantile_cont(f.lag_reporte_dias, 0.5) AS DOUBLE) AS mediana,
  avg(f.lag_reporte_dias) AS media, CAST(quantile_cont(f.lag_reporte_dias, 0.9) AS DOUBLE) AS p90
FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) WHERE f.lag_reporte_dias IS NOT NULL GROUP BY 1
