"""Writers: staging, schema-checked append, guarded replace, dead letters, quarantine, catalog tables."""
