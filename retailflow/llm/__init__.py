"""Preparing text for training language models: duplicates, contamination, toxicity,
credentials, licences, chat templates, tokens and fingerprints, each as a Spark job."""
