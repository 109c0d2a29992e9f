"""Readers for sheets, tables and databases, and writers for reports and stored tables."""
