"""The reward rules as DataFrame transformations, shared by batch and streaming jobs."""
