"""DataFrame operators: cleaning, splits, metrics, picks, curves, joins and bases."""
