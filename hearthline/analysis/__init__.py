"""Market analyses built on cleaned records: trends, supply, districts, comparable sales and entity resolution."""
