"""Readers and writers: tables, topic messages, the fact table and keyed stores."""
