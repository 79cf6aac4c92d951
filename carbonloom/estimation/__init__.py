"""Models fitted to the fact tables: trends, breakpoints, clusters, peers, imputation and prediction."""
