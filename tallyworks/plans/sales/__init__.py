"""Reports on offers and sales representative performance."""
