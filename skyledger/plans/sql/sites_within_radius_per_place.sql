-- sites_within_radius_per_place: brute force over every (place, airfield) pair.
, pairs AS (
    SELECT l.sk_local, s.type AS tipo,
        2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(s.latitude_deg) - radians(l.latitude)) / 2), 2)
            + cos(radians(l.latitude)) * cos(radians(s.latitude_deg))
            * pow(sin((radians(s.longitude_deg) - radians(l.longitude)) / 2), 2)))) AS km
    FROM dim_local l, airport_sites s
    WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND s.latitude_deg IS NOT NULL AND s.longitude_deg IS NOT NULL
)
SELECT sk_local, tipo, count(*) AS qtd, CAST(printf('%.2f', min(km)) AS DOUBLE) AS mais_proximo_km
FROM pairs WHERE km <= 50 GROUP BY ALL
