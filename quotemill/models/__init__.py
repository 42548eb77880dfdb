"""Models trained on quote history: forecasts, clusters, factors and regimes."""
