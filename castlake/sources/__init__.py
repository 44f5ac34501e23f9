"""Table schemas and reads, landing layout, schema evolution and drift, rollup export, shared folders."""
