"""DataFrame operators: cleaning, enrichment, roll-ups, tracks, spatial joins, sketches and models."""
