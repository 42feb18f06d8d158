"""Restartable streaming versions of the registry ingest, monthly report, food trend and store clean."""
