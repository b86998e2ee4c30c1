"""Reports on the statement run log, where each run is a tree of plan steps with costs."""
