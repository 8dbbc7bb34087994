"""Tests for the corpus operators. All texts, pages, conversations and insults are synthetic test data."""
