-- Reference result of layer_row_counts (DuckDB); follows the shared steps in layers.sql.
SELECT 'raw_stores' AS table_name, count(*) AS row_count FROM merged_stores
UNION ALL SELECT 'raw_sales', count(*) FROM merged_sales
UNION ALL SELECT 'raw_features', count(*) FROM merged_features
UNION ALL SELECT 'date_dim', count(*) FROM date_dim
UNION ALL SELECT 'store_dim', count(*) FROM store_dim
UNION ALL SELECT 'fact_history', count(*) FROM fact_history
UNION ALL SELECT 'fact', count(*) FROM fact
UNION ALL SELECT 'gold', count(*) FROM gold
