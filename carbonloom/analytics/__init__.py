"""Time series, regional and economic analyses of the fact tables."""
