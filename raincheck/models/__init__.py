"""Statistical models of ratings and weather."""
