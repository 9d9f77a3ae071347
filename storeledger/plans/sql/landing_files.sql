-- Reference result of landing_files (DuckDB); follows the shared steps in layers.sql.
SELECT file_name, max(loaded_at) AS loaded_at, count(*) AS n_lines,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes,
       max(CASE WHEN line_no = 1 THEN regexp_replace(line, '\r$', '') END) AS header
FROM fl GROUP BY file_name
