"""Reading extracts and delimited files; the warehouse catalog."""
