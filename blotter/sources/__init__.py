"""Reading and writing incident data: Parquet inputs, CSV exports and stored tables."""
