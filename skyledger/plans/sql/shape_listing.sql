-- shape_listing: final query over the warehouse CTEs of warehouse.sql.
SELECT * FROM dim_formato ORDER BY grupo_formato NULLS LAST, shape_normalizado NULLS LAST, shape_original NULLS LAST
