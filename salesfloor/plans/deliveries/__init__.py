"""Ingestion of the feed files delivered by stores."""
