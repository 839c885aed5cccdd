-- approx_top_places: the exact counts of places holding at least 1% of staged rows.
SELECT cidade, estado, pais, count(*) AS qtd_estimada FROM staging GROUP BY ALL
HAVING count(*) >= 0.01 * (SELECT count(*) FROM staging)
