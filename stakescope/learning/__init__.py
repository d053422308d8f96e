"""Models fitted on the chain tables: exit risk, segments, block fees and income forecasts."""
