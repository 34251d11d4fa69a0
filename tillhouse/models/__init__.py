"""Warehouse models: staging and cleaning, dimensions, the sales fact table and five marts."""
