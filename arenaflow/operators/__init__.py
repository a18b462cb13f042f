"""DataFrame operators: windows, sides, joins, aggregates, dedupe, routing,
caller-supplied logic and per-delivery watermarks."""
