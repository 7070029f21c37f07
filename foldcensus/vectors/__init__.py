"""Search and clustering over domain embeddings."""
