"""The hours panel maintained continuously with Structured Streaming."""
