"""DataFrame operators reused by the models: dedupe, windows, reshaping, pairs, checks."""
