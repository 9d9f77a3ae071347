-- Reference result of check_store_type_values (DuckDB); follows the shared steps in layers.sql.
SELECT store_id, dept_id, store_type FROM store_dim
WHERE store_type IS NOT NULL AND store_type NOT IN ('A', 'B', 'C')
