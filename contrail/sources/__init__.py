"""Table and feed sources: landed polls, snapshot decoding and schema-checked table I/O."""
