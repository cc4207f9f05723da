"""Multi-step jobs that load, maintain and publish entire datasets."""
