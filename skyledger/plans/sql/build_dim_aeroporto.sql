-- build_dim_aeroporto: final query over the warehouse CTEs of warehouse.sql.
SELECT * FROM airport_full
