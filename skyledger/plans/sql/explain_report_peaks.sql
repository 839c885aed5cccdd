-- explain_report_peaks: over the full grid of cells and months, empty ones included.
, monthly AS (
    SELECT round_even(latitude, 0) AS lat_r, round_even(longitude, 0) AS lon_r,
        CAST(date_trunc('month', data_completa) AS DATE) AS month, count(*) AS n
    FROM staging WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT c.lat_r, c.lon_r, CAST(g.m AS DATE) AS month, COALESCE(n.n, 0) AS relatos
    FROM (SELECT DISTINCT lat_r, lon_r FROM monthly) c
    CROSS JOIN generate_series((SELECT min(month) FROM monthly), (SELECT max(month) FROM monthly), INTERVAL 1 MONTH) g(m)
    LEFT JOIN monthly n ON n.lat_r = c.lat_r AND n.lon_r = c.lon_r AND n.month = g.m
),
based AS (
    SELECT *, COALESCE(sum(relatos) OVER (PARTITION BY lat_r, lon_r ORDER BY month ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING), 0) AS before
    FROM grid
),
distances AS (
    SELECT p.line_no, CAST(printf('%.2f', min(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(s.latitude_deg) - radians(p.latitude)) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(s.latitude_deg))
            * pow(sin((radians(s.longitude_deg) - radians(p.longitude)) / 2), 2)))))) AS DOUBLE) AS km
    FROM staging p, sites s WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL GROUP BY p.line_no
)
SELECT b.lat_r, b.lon_r, strftime(b.month, '%Y%m') AS ano_mes, b.relatos, CAST(b.before AS BIGINT) AS relatos_ano_anterior,
    (SELECT count(*) FROM dim_evento_espacial e WHERE date_trunc('month', e.data_lancamento) = b.month) AS lancamentos,
    (SELECT CAST(max(pageviews_mensais) AS BIGINT) FROM dim_interesse_cultural i
     WHERE i.termo = 'UFO' AND i.idioma = 'en' AND i.ano_mes = strftime(b.month, '%Y%m')) AS pageviews,
    c.temperatura, c.cobertura_nuvens,
    (SELECT avg(km) FROM staging s JOIN distances d USING (line_no) WHERE round_even(s.latitude, 0) = b.lat_r
     AND round_even(s.longitude, 0) = b.lon_r AND date_trunc('month', s.data_completa) = b.month) AS distancia_media_km
FROM based b LEFT JOIN dim_clima_full c ON c.lat_r = b.lat_r AND c.lon_r = b.lon_r AND c.mes = month(b.month)
WHERE b.relatos >= 5 AND b.relatos >= 3 * b.before / 12
