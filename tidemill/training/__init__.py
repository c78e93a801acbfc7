"""Training word vectors on the corpus."""
