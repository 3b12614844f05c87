"""Training-data operators: language, toxicity, duplicates, benchmark leaks, pages, archives, mixes, token files and vector search."""
