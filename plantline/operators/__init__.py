"""DataFrame-to-DataFrame operators: validation, loading, analytics, SPC and reports."""
