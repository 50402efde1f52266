"""Structured Streaming jobs over the shipment event feed."""
