"""DataFrame operators: windows, ranking, running values, joins, lateness, offsets."""
