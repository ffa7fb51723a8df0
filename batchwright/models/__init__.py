"""Lightweight models that learn baselines from warehouse data to detect anomalies."""
