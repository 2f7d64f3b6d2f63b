"""DuckDB reference SQL, one file per job."""
