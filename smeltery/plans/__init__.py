"""Jobs that orchestrate loading, rebuilding, validating and publishing tables."""
