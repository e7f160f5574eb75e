"""Operators for preparing text corpora: filtering, de-duplication, scoring, privacy and encoding."""
