-- reports_by_climate_code: final query over the warehouse CTEs of warehouse.sql.
SELECT c.codigo_clima, count(*) AS qtd, round(avg(c.temperatura), 2) AS temperatura_media
FROM fato_avistamento f LEFT JOIN dim_clima c USING (sk_clima) GROUP BY 1
