"""Storage for the lake's layers: plain, batched and versioned Parquet tables."""
