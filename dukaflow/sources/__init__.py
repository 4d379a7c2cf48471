"""Source tables: declared schemas, loading, snapshot tables, SQL over the sources and CSV export."""
