-- content_duplicate_reports: groups of staged rows equal in time, place, shape and duration.
SELECT data_completa, cidade, estado, pais, shape, duracao_segundos, count(*) AS linhas, min(line_no) AS primeira_linha
FROM staging GROUP BY data_completa, cidade, estado, pais, shape, duracao_segundos HAVING count(*) >= 2
