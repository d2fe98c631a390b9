"""Readers, parsers and writers for tables, exports, polls and stored results."""
