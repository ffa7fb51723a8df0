"""Text preprocessing operators for LLM training. Not imported by the rest of batchwright."""
