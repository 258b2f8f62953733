"""Migration from a legacy loader: carrying over its dimension tables and reconciling their metrics."""
