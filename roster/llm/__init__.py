"""Preparing text corpora for training language models: filtering, near-duplicates,
repeated passages, decontamination, personal data, licences, mixing, sharding,
archives and token counts, each as a Spark job over whole tables."""
