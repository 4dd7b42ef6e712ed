"""Text corpus preparation for LLM training: crawl, clean, deduplicate, mix and tokenize."""
