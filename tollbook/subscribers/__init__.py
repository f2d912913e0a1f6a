"""Subscriber master data: cleaning, master record selection, change history and entity resolution."""
