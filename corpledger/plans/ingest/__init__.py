"""The batch ingestion pipeline and its individual stages."""
