-- link_complementary_reports: brute force over every pair of complementary and main report.
, main AS (
    SELECT line_no, sighted, latitude, longitude FROM typed2
    WHERE sighted IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
),
extra AS (
    SELECT line_no AS linha_extra, TRY_CAST(json_extract_string(json, '$.date_time') AS TIMESTAMP) AS seen,
        TRY_CAST(CASE WHEN json_type(json, '$.city_latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(json, '$.city_latitude') END AS DOUBLE) AS lat,
        TRY_CAST(CASE WHEN json_type(json, '$.city_longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN json_extract_string(json, '$.city_longitude') END AS DOUBLE) AS lon
    FROM (SELECT DISTINCT line_no, json FROM extra_report_lines WHERE json_valid(json) AND json_type(json) = 'OBJECT')
    WHERE regexp_full_match(json_extract_string(json, '$.date_time'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
),
pairs AS (
    SELECT linha_extra, line_no, CAST(date_diff('second', seen, sighted) AS INTEGER) AS diff,
        2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(latitude) - radians(lat)) / 2), 2)
            + cos(radians(lat)) * cos(radians(latitude)) * pow(sin((radians(longitude) - radians(lon)) / 2), 2)))) AS km
    FROM extra JOIN main ON sighted BETWEEN seen - INTERVAL 1 HOUR AND seen + INTERVAL 1 HOUR
)
SELECT linha_extra, arg_min(line_no, (abs(diff), km, line_no)) AS line_no,
    arg_min(diff, (abs(diff), km, line_no)) AS diferenca_segundos, arg_min(km, (abs(diff), km, line_no)) AS distancia_km
FROM pairs WHERE km <= 25 GROUP BY linha_extra
