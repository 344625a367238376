"""Models trained on the data and persisted for reuse: classifiers, embeddings, clusters and indexes."""
