"""Training-data preparation: filters, deduplication, mixing, scoring and packing of text corpora."""
