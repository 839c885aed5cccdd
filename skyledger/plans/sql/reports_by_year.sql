-- reports_by_year: final query over the warehouse CTEs of warehouse.sql.
SELECT t.ano, count(*) AS qtd FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo)
WHERE t.ano BETWEEN 1940 AND 2014 GROUP BY t.ano ORDER BY t.ano
