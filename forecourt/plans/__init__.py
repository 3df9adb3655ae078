"""End-to-end pipeline runs: loading extracts, publishing and validating models, and resuming interrupted runs."""
