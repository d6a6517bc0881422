"""Reports for the dashboard, finance, product and data owners. Each returns one DataFrame."""
