"""Data quality: extract profiles and sketches, and plausibility checks on the fact table."""
