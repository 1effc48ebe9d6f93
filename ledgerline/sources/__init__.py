"""Reading sources and writing layers, reports and catalog entries."""
