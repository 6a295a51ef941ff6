"""Climate statistics over the time series of each location or district."""
