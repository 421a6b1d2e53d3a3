"""A hidden Markov model of the corpus, used to score text by its likelihood."""
