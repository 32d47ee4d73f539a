"""Table-in, table-out Spark operators, one module per concern."""
