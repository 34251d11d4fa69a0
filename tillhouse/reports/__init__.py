"""Sales, store, product and customer reports built on the sales fact table."""
