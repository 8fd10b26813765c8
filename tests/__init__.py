"""Test suite for voltrail."""
