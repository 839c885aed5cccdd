-- interest_series: final query over the warehouse CTEs of warehouse.sql.
SELECT ano_mes, termo, idioma, pageviews_mensais FROM dim_interesse_cultural
WHERE idioma = 'en' AND termo IN ('UFO', 'Unidentified_flying_object') ORDER BY ano_mes, termo
