"""Column-level building blocks: the flow JSON codec, routing days and charsets."""
