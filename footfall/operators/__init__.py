"""Study-independent DataFrame operators for panels, reshaping, windows and aggregations."""
