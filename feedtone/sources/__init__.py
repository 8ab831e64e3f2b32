"""Table schemas, and readers and writers for the supported data formats."""
