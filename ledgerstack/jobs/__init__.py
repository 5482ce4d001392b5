"""Batch jobs: raw-layer ingest, dimension snapshots and report export."""
