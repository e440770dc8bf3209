"""Star schema transformations that build dimensions, facts and the order view from both sources."""
