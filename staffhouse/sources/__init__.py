"""Source and sink connectors: landing zone, delivered files, warehouse store, documents, JDBC, text."""
