"""Readers and writers: text matrices, ARFF files, models and versioned tables."""
