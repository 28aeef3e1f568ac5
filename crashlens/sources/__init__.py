"""Reading and writing crash tables: declared schemas, table loading, CSV scan and sink."""
