"""Data quality: reusable column checks, business rule audits, and a status report covering both."""
