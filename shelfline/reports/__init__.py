"""Read-only reports and lookups. Each takes a session and a dataset and returns a DataFrame."""
