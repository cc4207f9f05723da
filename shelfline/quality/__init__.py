"""Data quality checks: schema constraints, type coercion and cross-table reconciliation."""
