-- interest_month_conflicts: final query over the warehouse CTEs of warehouse.sql.
SELECT ano_mes, termo, idioma, plataforma, count(*) AS linhas, min(pageviews_mensais) AS minimo, max(pageviews_mensais) AS maximo
FROM dim_interesse_cultural GROUP BY ALL HAVING count(*) >= 2
