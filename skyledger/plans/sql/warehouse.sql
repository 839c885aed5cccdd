-- The warehouse stated as DuckDB SQL over the landed tables (views named as
-- the tables), used to test the Spark jobs. Nearest airfield and nearest
-- launch are brute force here, so they share no algorithm with the jobs.
-- HTML decoding covers the three entities the landed cities contain.
WITH
lines AS (
    SELECT * FROM sighting_reports
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY line_no) = 1
),
typed0 AS (
    SELECT
        line_no,
        regexp_full_match(datetime, '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})') AS dt_ok,
        TRY_CAST(regexp_extract(datetime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 1) AS INT) AS mo,
        TRY_CAST(regexp_extract(datetime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 2) AS INT) AS dd,
        TRY_CAST(regexp_extract(datetime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 3) AS INT) AS yy,
        TRY_CAST(regexp_extract(datetime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 4) AS INT) AS hh,
        TRY_CAST(regexp_extract(datetime, '^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$', 5) AS INT) AS mi,
        CASE WHEN regexp_full_match(date_posted, '(\d{1,2})/(\d{1,2})/(\d{4})') THEN TRY_CAST(printf('%04d-%02d-%02d',
            TRY_CAST(regexp_extract(date_posted, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 3) AS INT),
            TRY_CAST(regexp_extract(date_posted, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 1) AS INT),
            TRY_CAST(regexp_extract(date_posted, '^(\d{1,2})/(\d{1,2})/(\d{4})$', 2) AS INT)) AS DATE) END AS posted,
        lower(regexp_replace(city, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS city0,
        lower(regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS estado,
        lower(regexp_replace(country, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS country0,
        COALESCE(lower(regexp_replace(shape, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 'unknown') AS shape,
        regexp_replace(duration_seconds, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS dur_t,
        regexp_replace(latitude, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS lat_t,
        regexp_replace(longitude, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS lon_t
    FROM lines
),
typed1 AS (
    SELECT *,
        CASE WHEN dt_ok AND hh < 24 AND mi < 60 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:00', yy, mo, dd, hh, mi) AS TIMESTAMP) END AS sighted,
        replace(replace(replace(replace(city0, '&#44;', ','), '&#44', ','), '&ccedil;', 'ç'), '&amp;', '&') AS cidade,
        CASE WHEN regexp_full_match(dur_t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(dur_t AS DOUBLE) END AS dur,
        CASE WHEN regexp_full_match(lat_t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(lat_t AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(lon_t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN CAST(lon_t AS DOUBLE) END AS longitude
    FROM typed0
),
typed2 AS (
    SELECT *,
        CAST(floor((epoch(CAST(posted AS TIMESTAMP)) - epoch(sighted)) / 86400) AS INTEGER) AS lag0,
        trim(lower(regexp_extract(cidade, '\(([^)]+)\)\s*$', 1))) AS inside
    FROM typed1
),
typed AS (
    SELECT
        line_no,
        date_trunc('hour', sighted) AS data_completa,
        cidade, estado,
        COALESCE(country0, CASE
            WHEN inside = '' THEN NULL
            WHEN contains(inside, 'turkey') THEN 'tr' WHEN contains(inside, 'sweden') THEN 'se'
            WHEN contains(inside, 'iceland') THEN 'is' WHEN contains(inside, 'mexico') THEN 'mx'
            WHEN contains(inside, 'france') THEN 'fr' WHEN contains(inside, 'germany') THEN 'de'
            WHEN contains(inside, 'italy') THEN 'it' WHEN contains(inside, 'spain') THEN 'es'
            WHEN contains(inside, 'india') THEN 'in' WHEN contains(inside, 'japan') THEN 'jp'
            WHEN contains(inside, 'brazil') THEN 'br' WHEN contains(inside, 'china') THEN 'cn'
            WHEN contains(inside, 'australia') THEN 'au' WHEN contains(inside, 'canada') THEN 'ca'
            WHEN contains(inside, 'uk') THEN 'gb' WHEN contains(inside, 'england') THEN 'gb'
            WHEN contains(inside, 'scotland') THEN 'gb' WHEN contains(inside, 'ireland') THEN 'ie'
            WHEN contains(inside, 'portugal') THEN 'pt' WHEN contains(inside, 'netherlands') THEN 'nl'
            WHEN contains(inside, 'russia') THEN 'ru' WHEN contains(inside, 'argentina') THEN 'ar'
            WHEN contains(inside, 'chile') THEN 'cl' WHEN contains(inside, 'colombia') THEN 'co'
            WHEN contains(inside, 'new zealand') THEN 'nz' WHEN contains(inside, 'south africa') THEN 'za'
            WHEN contains(inside, 'norway') THEN 'no' WHEN contains(inside, 'denmark') THEN 'dk'
            WHEN contains(inside, 'finland') THEN 'fi' WHEN contains(inside, 'switzerland') THEN 'ch'
            WHEN contains(inside, 'austria') THEN 'at' WHEN contains(inside, 'belgium') THEN 'be'
            WHEN contains(inside, 'poland') THEN 'pl' WHEN contains(inside, 'czech') THEN 'cz'
            WHEN contains(inside, 'greece') THEN 'gr' END, 'us') AS pais,
        shape,
        CASE WHEN dur < 0 THEN 0.0 WHEN dur > 86400 THEN 86400.0 ELSE dur END AS duracao_segundos,
        COALESCE(dur > 86400, false) AS duracao_suspeita,
        CASE WHEN lag0 BETWEEN 0 AND 36500 THEN lag0 END AS lag_reporte_dias,
        latitude, longitude, 'NUFORC' AS fonte
    FROM typed2
),
staging AS (
    SELECT * FROM typed WHERE data_completa IS NOT NULL
),
dim_tempo AS (
    SELECT CAST(i + 1 AS INTEGER) AS sk_tempo, TIMESTAMP '1900-01-01 00:00:00' + to_hours(i) AS data_completa,
        CAST(year(TIMESTAMP '1900-01-01 00:00:00' + to_hours(i)) AS INTEGER) AS ano,
        CAST(month(TIMESTAMP '1900-01-01 00:00:00' + to_hours(i)) AS INTEGER) AS mes,
        CAST(day(TIMESTAMP '1900-01-01 00:00:00' + to_hours(i)) AS INTEGER) AS dia,
        CAST(hour(TIMESTAMP '1900-01-01 00:00:00' + to_hours(i)) AS INTEGER) AS hora,
        ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo'][isodow(TIMESTAMP '1900-01-01 00:00:00' + to_hours(i))] AS dia_semana,
        CAST(quarter(TIMESTAMP '1900-01-01 00:00:00' + to_hours(i)) AS INTEGER) AS trimestre
    FROM range(0, 1113241) t(i)
),
places AS (
    SELECT cidade, estado, pais, avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM staging GROUP BY ALL
),
dim_local AS (
    SELECT CAST(row_number() OVER (ORDER BY cidade NULLS LAST, estado NULLS LAST, pais NULLS LAST) AS INTEGER) AS sk_local,
        cidade, estado, pais, latitude, longitude,
        CASE WHEN pais IN ('us', 'ca') THEN 'America do Norte'
             WHEN pais IN ('mx') THEN 'America Central'
             WHEN pais IN ('br', 'ar', 'cl', 'co') THEN 'America do Sul'
             WHEN pais IN ('gb', 'de', 'fr', 'it', 'es', 'pt', 'nl', 'be', 'ch', 'at', 'se', 'no', 'dk', 'fi', 'pl', 'cz', 'gr', 'ie', 'is', 'ru') THEN 'Europa'
             WHEN pais IN ('in', 'jp', 'cn') THEN 'Asia'
             WHEN pais IN ('au', 'nz') THEN 'Oceania'
             ELSE 'Outros' END AS regiao
    FROM places
),
shape_names AS (
    SELECT * FROM (VALUES
        ('light', 'luz'), ('flash', 'luz'), ('flare', 'luz'), ('fireball', 'bola de fogo'),
        ('circle', 'disco'), ('disk', 'disco'), ('sphere', 'esfera'), ('oval', 'oval'),
        ('round', 'redondo'), ('dome', 'cúpula'), ('egg', 'ovo'), ('triangle', 'triângulo'),
        ('chevron', 'chevron'), ('delta', 'delta'), ('cross', 'cruz'), ('diamond', 'diamante'),
        ('rectangle', 'retângulo'), ('hexagon', 'hexágono'), ('pyramid', 'pirâmide'),
        ('crescent', 'crescente'), ('cigar', 'charuto'), ('cylinder', 'cilindro'), ('cone', 'cone'),
        ('teardrop', 'lágrima'), ('formation', 'formação'), ('changing', 'mutável'),
        ('changed', 'mutável'), ('other', 'outro')) v(raw_shape, nome)
),
shapes AS (
    SELECT s.shape AS shape_original, min(s.line_no) AS first_line,
        COALESCE(any_value(n.nome), 'desconhecido') AS shape_normalizado
    FROM staging s LEFT JOIN shape_names n ON n.raw_shape = s.shape GROUP BY s.shape
),
dim_formato AS (
    SELECT CAST(row_number() OVER (ORDER BY first_line) AS INTEGER) AS sk_formato, shape_original, shape_normalizado,
        CASE WHEN shape_normalizado IN ('luz', 'bola de fogo') THEN 'Luminoso'
             WHEN shape_normalizado IN ('disco', 'esfera', 'oval', 'redondo', 'cúpula', 'ovo') THEN 'Circular'
             WHEN shape_normalizado IN ('triângulo', 'chevron', 'delta', 'cruz', 'diamante', 'retângulo', 'hexágono', 'pirâmide', 'crescente') THEN 'Angular'
             WHEN shape_normalizado IN ('charuto', 'cilindro', 'cone', 'lágrima') THEN 'Alongado'
             WHEN shape_normalizado IN ('formação', 'mutável') THEN 'Complexo'
             ELSE 'Indefinido' END AS grupo_formato
    FROM shapes
),
dim_fonte AS (
    SELECT * FROM (VALUES (1, 'NUFORC'), (2, 'HuggingFace'), (3, 'GEIPAN')) v(sk_fonte, nome_fonte)
),
cells AS (
    SELECT round_even(latitude, 0) AS lat_r, round_even(longitude, 0) AS lon_r, count(*) AS qtd
    FROM staging WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
),
top_cells AS (
    SELECT CAST(row_number() OVER (ORDER BY qtd DESC, lat_r, lon_r) AS INTEGER) AS rank, lat_r, lon_r, qtd
    FROM cells ORDER BY qtd DESC, lat_r, lon_r LIMIT 200
),
clima0 AS (
    SELECT c.rank, c.lat_r, c.lon_r, CAST(m AS INTEGER) AS mes,
        30 - 0.68 * abs(c.lat_r) - 0.4 * abs(c.lat_r) * cos(2 * pi() * (m - CASE WHEN c.lat_r >= 0 THEN 1 ELSE 7 END) / 12) AS temp_raw,
        CAST(printf('%.1f', greatest(5.0, least(95.0, 50 + 20 * cos(radians(c.lat_r * 2)) + 10 * sin(2 * pi() * m / 12)))) AS DOUBLE) AS cobertura_nuvens,
        5 + 15 * sin(radians(abs(c.lat_r))) AS vento_raw
    FROM top_cells c, range(1, 13) t(m)
),
dim_clima_full AS (
    SELECT CAST(12 * (rank - 1) + mes AS INTEGER) AS sk_clima, lat_r, lon_r, mes, cobertura_nuvens,
        CAST(printf('%.1f', greatest(1.0, 30 - cobertura_nuvens * 0.25)) AS DOUBLE) AS visibilidade,
        CAST(printf('%.1f', vento_raw) AS DOUBLE) AS vento,
        CAST(printf('%.1f', temp_raw) AS DOUBLE) AS temperatura,
        CASE WHEN cobertura_nuvens >= 0 AND cobertura_nuvens < 20 THEN '0'
             WHEN cobertura_nuvens >= 20 AND cobertura_nuvens < 50 THEN '1'
             WHEN cobertura_nuvens >= 50 AND cobertura_nuvens < 80 THEN '2' ELSE '3' END AS codigo_clima
    FROM clima0
),
dim_clima AS (
    SELECT sk_clima, cobertura_nuvens, visibilidade, vento, temperatura, codigo_clima FROM dim_clima_full
),
clima_lookup AS (
    SELECT lat_r, lon_r, mes, sk_clima FROM dim_clima_full
),
located AS (
    SELECT cidade, estado, pais, line_no, latitude, longitude FROM staging
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cidade, estado, pais ORDER BY line_no) = 1
),
sites AS (
    SELECT id, name, type, latitude_deg, longitude_deg FROM airport_sites
    WHERE type IN ('small_airport', 'medium_airport', 'large_airport')
      AND name IS NOT NULL AND latitude_deg IS NOT NULL AND longitude_deg IS NOT NULL
),
site_pairs AS (
    SELECT p.line_no, s.id, s.name, s.type,
        2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(s.latitude_deg) - radians(p.latitude)) / 2), 2)
            + cos(radians(p.latitude)) * cos(radians(s.latitude_deg))
            * pow(sin((radians(s.longitude_deg) - radians(p.longitude)) / 2), 2)))) AS km
    FROM located p, sites s
),
nearest AS (
    SELECT line_no, arg_min(id, (km, id)) AS id, arg_min(name, (km, id)) AS name,
        arg_min(type, (km, id)) AS type, min(km) AS km
    FROM site_pairs GROUP BY line_no
),
airport_full AS (
    SELECT CAST(row_number() OVER (ORDER BY p.line_no) AS INTEGER) AS sk_aeroporto,
        n.name AS aeroporto_mais_proximo, CAST(printf('%.2f', n.km) AS DOUBLE) AS distancia_km,
        n.type AS tipo_aeroporto, p.cidade, p.estado, p.pais
    FROM located p JOIN nearest n USING (line_no)
),
dim_aeroporto AS (
    SELECT sk_aeroporto, aeroporto_mais_proximo, distancia_km, tipo_aeroporto FROM airport_full
),
launch0 AS (
    SELECT launch_row,
        left(trim(regexp_replace(string_split(detail, ' ')[-1], '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), 150) AS missao,
        left(regexp_replace(company_name, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 50) AS agencia,
        CAST(try_strptime(regexp_replace(datum, '\s+\d{2}:\d{2} UTC$', ''), '%a %b %d, %Y') AS DATE) AS data_lancamento
    FROM launch_records
),
launch1 AS (
    SELECT * FROM launch0 WHERE data_lancamento IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY missao, data_lancamento ORDER BY launch_row) = 1
),
dim_evento_espacial AS (
    SELECT CAST(row_number() OVER (ORDER BY launch_row) AS INTEGER) AS sk_evento_espacial, missao, agencia,
        data_lancamento, CAST(NULL AS DOUBLE) AS distancia_janela
    FROM launch1
),
pv_items AS (
    SELECT r.fetch_id, r.termo, r.idioma, i AS pos,
        json_extract_string(r.body, '$.items[' || i || '].timestamp') AS ts,
        json_extract(r.body, '$.items[' || i || '].views') AS views_json
    FROM pageview_responses r, range(0, CAST(json_array_length(r.body, '$.items') AS BIGINT)) t(i)
    WHERE r.status = 200 AND r.body IS NOT NULL AND json_valid(r.body)
),
pageviews AS (
    SELECT fetch_id, pos, termo, idioma, left(ts, 6) AS ano_mes,
        CASE WHEN json_type(views_json) IN ('BIGINT', 'UBIGINT') THEN CAST(views_json AS BIGINT) END AS pageviews,
        'wikipedia' AS plataforma
    FROM pv_items
),
interest0 AS (
    SELECT ano_mes, pageviews, termo, idioma, plataforma, min((fetch_id, pos)) AS first_seen
    FROM pageviews WHERE pageviews IS NOT NULL GROUP BY ALL
),
dim_interesse_cultural AS (
    SELECT CAST(row_number() OVER (ORDER BY first_seen) AS INTEGER) AS sk_interesse_cultural, ano_mes,
        CAST(pageviews AS INTEGER) AS pageviews_mensais, termo, idioma, plataforma
    FROM interest0
),
fact0 AS (
    SELECT s.*, CAST(date_diff('hour', TIMESTAMP '1900-01-01 00:00:00', s.data_completa) + 1 AS INTEGER) AS sk_tempo,
        l.sk_local, f.sk_formato, fo.sk_fonte, a.sk_aeroporto, c.sk_clima
    FROM staging s
    JOIN dim_local l ON l.cidade = s.cidade AND l.estado = s.estado AND l.pais = s.pais
    JOIN dim_formato f ON f.shape_original = s.shape
    JOIN dim_fonte fo ON fo.nome_fonte = s.fonte
    LEFT JOIN airport_full a ON a.cidade = s.cidade AND a.estado = s.estado AND a.pais = s.pais
    LEFT JOIN clima_lookup c ON c.lat_r = round(s.latitude, 0) AND c.lon_r = round(s.longitude, 0)
        AND c.mes = month(s.data_completa)
    WHERE s.data_completa BETWEEN TIMESTAMP '1900-01-01 00:00:00' AND TIMESTAMP '2026-12-31 00:00:00'
),
launch_pairs AS (
    SELECT f.line_no, e.sk_evento_espacial, e.data_lancamento,
        abs(date_diff('day', e.data_lancamento, CAST(f.data_completa AS DATE))) AS gap
    FROM fact0 f JOIN dim_evento_espacial e
      ON e.data_lancamento BETWEEN CAST(f.data_completa AS DATE) - 30 AND CAST(f.data_completa AS DATE) + 30
),
nearest_launch AS (
    SELECT line_no, arg_min(sk_evento_espacial, (gap, data_lancamento, sk_evento_espacial)) AS sk_evento_espacial
    FROM launch_pairs GROUP BY line_no
),
fact1 AS (
    SELECT f.*, n.sk_evento_espacial, i.sk_interesse_cultural
    FROM fact0 f
    LEFT JOIN nearest_launch n USING (line_no)
    LEFT JOIN dim_interesse_cultural i ON i.plataforma = 'wikipedia' AND i.idioma = 'en' AND i.termo = 'UFO'
        AND i.ano_mes = strftime(f.data_completa, '%Y%m')
),
fato_avistamento AS (
    SELECT CAST(row_number() OVER (ORDER BY line_no, sk_interesse_cultural NULLS FIRST) AS BIGINT) AS sk_avistamento,
        sk_tempo, sk_local, sk_formato, sk_fonte, sk_clima, sk_aeroporto, sk_evento_espacial, sk_interesse_cultural,
        duracao_segundos, duracao_suspeita, lag_reporte_dias, latitude, longitude, 1 AS quantidade_relato
    FROM fact1
)
