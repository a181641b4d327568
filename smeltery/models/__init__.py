"""Silver and gold models: transformations from one medallion layer to the next."""
