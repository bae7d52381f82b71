"""Training-data preparation: deduplication, filtering, decontamination, tokenising and packing."""
