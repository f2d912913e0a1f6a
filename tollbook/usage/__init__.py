"""Usage events: cleaning, labelling, weekly aggregation and campaign qualification."""
