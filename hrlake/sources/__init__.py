"""Reading and writing data files: landing-table Parquet, CSV uploads,
Avro snapshots and upload records."""
