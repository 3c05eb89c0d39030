"""Reusable table operators: ordered scans, versioning, temporal joins and checks."""
