"""Column expressions for dates, rule patterns, request verdicts, HTML scripts and object keys."""
