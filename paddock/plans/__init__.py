"""Logical plans of the jobs: warehouse load, quality checks, analytics, features, dashboards."""
