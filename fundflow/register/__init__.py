"""Public fund register snapshots, change history and reconciliation with the product registry."""
