"""Jobs that use or derive word vectors: similarity, analogies, text vectors, clusters and decompositions."""
