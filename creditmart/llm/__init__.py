"""Preparation of text for language models: filtering, deduplication, token
files, search and scoring, as Spark jobs over tables of documents."""
