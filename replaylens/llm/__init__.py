"""Training-data preparation: filters, deduplication, tokenization and ordered output."""
