"""End-to-end jobs: the layers from source feeds to the fact table, and the loads that keep the warehouse current."""
