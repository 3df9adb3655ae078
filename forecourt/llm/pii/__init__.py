"""Detect and redact personally identifiable information (PII).

`formats` defines strict rules and checksums, `candidates` the high-recall generators and their features, `model` the
boosted trees that classify candidates, and `examples` synthetic training data for use when no annotations exist.
"""
