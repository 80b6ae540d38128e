"""Readers: the transaction topic, the landing directory, the lake and the alert store."""
