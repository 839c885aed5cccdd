-- nearest_airport_per_report: brute force over every (report, airport) pair.
, pairs AS (
    SELECT p.line_no, s.id, s.name, s.type,
        2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(s.latitude_deg) - radians(p.latitude)) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(s.latitude_deg))
            * pow(sin((radians(s.longitude_deg) - radians(p.longitude)) / 2), 2)))) AS km
    FROM staging p, sites s WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
)
SELECT line_no, arg_min(id, (km, id)) AS id_aeroporto, arg_min(name, (km, id)) AS nome,
    arg_min(type, (km, id)) AS tipo, CAST(printf('%.2f', min(km)) AS DOUBLE) AS distancia_km
FROM pairs GROUP BY line_no
