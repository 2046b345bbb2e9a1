"""DataFrame operators: current rows, prices, containment, rollups, export."""
