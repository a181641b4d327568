"""Evaluate logged requests against ordered access rules and build access review reports."""
