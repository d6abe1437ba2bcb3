"""DataFrame operators: parsing, shaping, summaries, gap filling and points."""
