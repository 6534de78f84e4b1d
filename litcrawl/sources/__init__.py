"""Reading landed tables and the store: declared schemas, checked reads, appends and fetching."""
