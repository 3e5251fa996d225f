"""Tests for the corpus operators. All texts, people and credentials in them are synthetic."""
