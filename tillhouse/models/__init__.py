"""Models built on sales data: entity resolution, market basket analysis and prediction."""
