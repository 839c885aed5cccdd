-- plan_weather_requests: requests numbered by place and day.
, requests AS (
    SELECT s.cidade, s.estado, s.pais, CAST(s.data_completa AS DATE) AS dia, l.latitude, l.longitude, count(*) AS relatos
    FROM staging s JOIN places l ON l.cidade IS NOT DISTINCT FROM s.cidade AND l.estado IS NOT DISTINCT FROM s.estado
        AND l.pais IS NOT DISTINCT FROM s.pais
    WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(ceil(row_number() OVER (ORDER BY cidade NULLS FIRST, estado NULLS FIRST, pais NULLS FIRST, dia) / 10000.0) AS INTEGER) AS lote
FROM requests
