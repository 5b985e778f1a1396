"""Tests for the text operators. All texts, conversations and crawl records are synthetic."""
