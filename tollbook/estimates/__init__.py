"""Approximate queries using compact, mergeable sketches, where an exact result would shuffle every key."""
