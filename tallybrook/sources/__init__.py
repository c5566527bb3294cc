"""Table schemas, the store that publishes the tables, and readers for raw landed data."""
