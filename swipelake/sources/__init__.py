"""Readers and writers: archived feeds, CSV folders, stored tables and message topics."""
