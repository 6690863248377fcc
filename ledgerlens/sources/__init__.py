"""Readers of stored tables and broker exports, and writers of result datasets."""
