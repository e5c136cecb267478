"""Batch processing of LLM questions and responses."""
