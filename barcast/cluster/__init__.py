"""Cluster utilities: size limits, shared scratch storage, skew handling and Arrow batch processing."""
