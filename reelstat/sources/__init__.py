"""Where rows come from and where they are stored: Parquet, CSV, the catalog and JDBC."""
