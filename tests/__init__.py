"""Test suite for lintel."""
