"""Statistical models, fitted for all series in one job and stored as tables of numeric parameters."""
