-- top_climate_cells: final query over the warehouse CTEs of warehouse.sql.
SELECT rank, lat_r, lon_r, qtd FROM top_cells
