"""Landed sources: payload validation and flattening, history and snapshot ingestion, sinks."""
