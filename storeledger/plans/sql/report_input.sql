-- Reference result of report_input (DuckDB); follows the shared steps in layers.sql.
SELECT * FROM report_input
