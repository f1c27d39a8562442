"""Read the business tables and write job results."""
