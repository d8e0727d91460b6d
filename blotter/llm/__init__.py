"""Text and embedding preprocessing for LLM training: filtering, deduplication, redaction and tokenization."""
