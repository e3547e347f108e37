"""Tables updated incrementally from new deliveries, shared by batch and streaming jobs."""
