-- measure_launch_effect: every launch against every report.
, mentions AS (
    SELECT fetch_no, i, json_extract(body, '$.results[' || i || ']') AS r
    FROM launch_pages, range(0, CAST(json_array_length(body, '$.results') AS BIGINT)) t(i)
),
last_mention AS (
    SELECT json_extract_string(r, '$.id') AS id, arg_max(r, (fetch_no, i)) AS r FROM mentions
    WHERE json_extract_string(r, '$.id') IS NOT NULL GROUP BY 1
),
launches AS (
    SELECT id, TRY_CAST(replace(replace(json_extract_string(r, '$.net'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS lancamento,
        TRY_CAST(json_extract_string(r, '$.pad.latitude') AS DOUBLE) AS lat, TRY_CAST(json_extract_string(r, '$.pad.longitude') AS DOUBLE) AS lon
    FROM last_mention WHERE regexp_full_match(json_extract_string(r, '$.net'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
),
near AS (
    SELECT l.id, abs(date_diff('day', CAST(l.lancamento AS DATE), CAST(s.data_completa AS DATE))) AS gap
    FROM launches l JOIN staging s ON CAST(s.data_completa AS DATE) BETWEEN CAST(l.lancamento AS DATE) - 30 AND CAST(l.lancamento AS DATE) + 30
    WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(s.latitude) - radians(l.lat)) / 2), 2)
            + cos(radians(l.lat)) * cos(radians(s.latitude)) * pow(sin((radians(s.longitude) - radians(l.lon)) / 2), 2)))) <= 1000
)
SELECT l.id, l.lancamento, count(*) FILTER (n.gap <= 1) AS relatos_3_dias, count(n.gap) AS relatos_61_dias,
    (count(*) FILTER (n.gap <= 1) / 3.0) / nullif(count(n.gap) / 61.0, 0) AS indice
FROM launches l LEFT JOIN near n ON n.id = l.id
WHERE l.lancamento IS NOT NULL AND l.lat IS NOT NULL AND l.lon IS NOT NULL GROUP BY l.id, l.lancamento
