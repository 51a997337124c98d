"""Data mining on sales: market basket analysis, entity resolution, and summaries based on sketches or samples."""
