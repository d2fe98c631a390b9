"""Text corpus preparation for language models: extraction, filtering, deduplication, search, mixing and packing."""
