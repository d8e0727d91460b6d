"""Tests for the corpus operators. All texts, names, numbers and credentials in these tests are synthetic."""
