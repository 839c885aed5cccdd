-- explode_pageview_responses: one row per returned item, views NULL when missing.
SELECT termo, idioma, ano_mes, CASE WHEN json_type(views_json) IN ('BIGINT', 'UBIGINT') THEN CAST(views_json AS BIGINT) END AS pageviews,
    'wikipedia' AS plataforma
FROM (SELECT termo, idioma, left(ts, 6) AS ano_mes, views_json FROM pv_items)
