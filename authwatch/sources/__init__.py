"""Readers and writers: tables, topic messages, the alert log."""
