"""Reading extracts and tables, and writing study outputs."""
