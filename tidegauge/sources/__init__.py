"""Data sources: stored tables, provider downloads and delivered news files."""
