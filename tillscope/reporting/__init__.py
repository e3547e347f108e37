"""Text generation for the findings report, based on a few dozen aggregated rows."""
