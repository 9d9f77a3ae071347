-- Reference result of store_attribute_changes (DuckDB); follows the shared steps in layers.sql.
, ord AS (SELECT t, lag(t) OVER (ORDER BY t) AS pt FROM d_store)
SELECT n.store_id, n.t AS loaded_at, o.store_type AS old_type, n.store_type AS new_type,
       o.store_size AS old_size, n.store_size AS new_size
FROM stores_asof n JOIN ord ON n.t = ord.t
JOIN stores_asof o ON o.t = ord.pt AND o.store_id = n.store_id
WHERE o.store_type IS DISTINCT FROM n.store_type OR o.store_size IS DISTINCT FROM n.store_size
