"""Training, scoring and vector search for factor models."""
