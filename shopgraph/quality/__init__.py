"""Data quality checks. Each check returns its findings, so an empty result means that it passed."""
