"""Spark ML models that detect bots missed by rules and bot scores."""
