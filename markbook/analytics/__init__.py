"""Rankings, records and analyses built on valid, deduplicated performances."""
