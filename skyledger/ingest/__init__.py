"""Two-stage feed ingestion: publish payloads to a topic, then load the topic into the stores."""
