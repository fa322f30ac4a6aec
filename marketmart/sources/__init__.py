"""Readers and writers of the layers: landed payloads, raw, staging and marts."""
