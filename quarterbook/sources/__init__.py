"""Readers and writers: ledger tables, ZIP archives, registry, snapshots, outputs."""
