"""Reusable DataFrame operators: windows, rankings, running aggregates, watermarks,
timers, joins, layout control and user callbacks."""
