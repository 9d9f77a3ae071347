-- Reference result of raw_features_merge (DuckDB); follows the shared steps in layers.sql.
SELECT * FROM merged_features
