-- publish_dashboard_cube: all subtotals straight from the fact.
SELECT year(t.data_completa) AS ano, l.pais, s.grupo_formato, CAST(sum(f.quantidade_relato) AS BIGINT) AS relatos,
    count(DISTINCT f.sk_local) AS locais, avg(f.duracao_segundos) AS duracao_media,
    count(*) FILTER (f.duracao_suspeita) AS suspeitas
FROM fato_avistamento f JOIN dim_tempo t USING (sk_tempo) JOIN dim_local l USING (sk_local) JOIN dim_formato s USING (sk_formato)
GROUP BY CUBE (year(t.data_completa), l.pais, s.grupo_formato)
