"""Readers and writers: tables, landing files, the message feed and sinks."""
