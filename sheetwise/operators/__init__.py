"""DataFrame -> DataFrame operators: cleaning, analyses, series, forecasting,
anomalies, segmentation, retrieval and narrative facts."""
