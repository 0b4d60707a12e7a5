"""Operators that turn raw text and web pages into training data for language models."""
