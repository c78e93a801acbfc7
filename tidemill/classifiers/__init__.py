"""Classifiers for vectors, token windows and documents, plus extrinsic evaluation of word vectors."""
