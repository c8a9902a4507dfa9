"""Readers and writers: the raw lake, manifests, broker topics, the status
ledger, the quality report, the published store and external databases."""
