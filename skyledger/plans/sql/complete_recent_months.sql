-- complete_recent_months: the growth of every month by one more month of delay, month by month.
, known AS (
    SELECT year(t.sighted) * 12 + month(t.sighted) AS m, year(t.posted) * 12 + month(t.posted) AS p
    FROM typed2 t JOIN staging s USING (line_no) WHERE s.lag_reporte_dias IS NOT NULL AND t.sighted >= TIMESTAMP '1998-03-01 00:00:00'
),
reach AS (SELECT max(p) AS last, max(p) - (1998 * 12 + 3) AS z FROM known),
delays AS (SELECT CAST(d AS INTEGER) AS d FROM range(0, (SELECT z FROM reach)) r(d)),
growth AS (
    SELECT d, CASE WHEN count(k.m) FILTER (k.p - k.m <= d) = 0 THEN 1.0
        ELSE count(k.m) FILTER (k.p - k.m <= d + 1) / CAST(count(k.m) FILTER (k.p - k.m <= d) AS DOUBLE) END AS g
    FROM delays CROSS JOIN reach LEFT JOIN known k ON k.m + d + 1 <= last GROUP BY d
),
months AS (SELECT m, count(*) AS relatos FROM known GROUP BY m)
SELECT printf('%04d%02d', CAST((m - 1) // 12 AS INTEGER), CAST((m - 1) % 12 + 1 AS INTEGER)) AS ano_mes, relatos,
    relatos * COALESCE((SELECT product(g) FROM growth WHERE d >= last - m), 1.0) AS relatos_estimados
FROM months CROSS JOIN reach
