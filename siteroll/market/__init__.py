"""Market-wide analyses: market size, site openings and closures, and shared characteristics."""
