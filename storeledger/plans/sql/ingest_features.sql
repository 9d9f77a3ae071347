-- Reference result of ingest_features (DuckDB); follows the shared steps in layers.sql.
SELECT * FROM features_ok
