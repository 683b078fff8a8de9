"""Readers and writers of the wallet tables and the command log."""
