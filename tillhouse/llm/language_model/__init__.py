"""Text scoring with a hashed maximum-entropy language model trained on the corpus itself."""
