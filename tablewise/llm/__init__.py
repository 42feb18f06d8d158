"""Preparing text collections for language-model training, as Spark jobs."""
