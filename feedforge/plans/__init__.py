"""Composite jobs: conformed dimensions, facts, reports, analytics and layer writes."""
