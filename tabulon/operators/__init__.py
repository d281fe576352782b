"""DataFrame -> DataFrame operators: cleaning, charts, correlation, clustering, PCA, metrics."""
