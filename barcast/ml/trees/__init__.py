"""Boosted trees and forests. The ``*_steps`` modules contain per-task logic; the others distribute it with Spark."""
