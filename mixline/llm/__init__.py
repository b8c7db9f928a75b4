"""Preparation of training data for language models."""
