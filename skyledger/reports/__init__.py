"""Reports on curated tables. They accept DataFrames, so inputs need not be persisted first."""
