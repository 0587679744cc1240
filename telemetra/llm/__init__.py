"""Training-data preparation for language models: packing, tokenising, quality
rules, personal data, page text, near-duplicates, archives and language id."""
