"""Count-based jobs on article text: vocabulary, co-occurrence, search, extraction and sampling."""
