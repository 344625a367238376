"""Context retrieval for the model: text lines, embeddings, nearest-neighbor search and prompts."""
