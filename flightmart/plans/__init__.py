"""End-to-end jobs: warehouse loads, the delay analysis and the query catalog."""
