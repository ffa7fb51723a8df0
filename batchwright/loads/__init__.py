"""Load pending batches and publish lookups, facts, control rows and log events."""
