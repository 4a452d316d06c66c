"""Statistical models of prices and sales."""
