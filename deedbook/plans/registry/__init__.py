"""Jobs that build, search, export and incrementally refresh the three marts."""
