-- Reference result of ingest_stores (DuckDB); follows the shared steps in layers.sql.
SELECT store_id, store_type, store_size, loaded_at FROM stores_ok
