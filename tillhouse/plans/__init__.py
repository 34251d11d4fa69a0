"""End-to-end pipelines that build the warehouse from a raw table or an export."""
