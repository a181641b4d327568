"""Test data builders and single-machine reference implementations used to verify the jobs."""
