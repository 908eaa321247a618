"""Column expressions for JSON documents, HTTP responses, names and timestamps."""
