"""Input schemas, batch and streaming readers, and the raw line parser."""
