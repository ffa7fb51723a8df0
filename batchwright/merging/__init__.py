"""Compare extracts with the fact table and with each other, and merge them in one operation."""
