"""Per-row helpers (HTML tree, extraction rules) and reusable column expressions."""
