"""Structured Streaming jobs that incrementally update warehouse tables.

No job sets an event-time watermark, because it would silently drop revenue: refunds arrive weeks late,
and a single network switch with its clock set to 2038 would advance the watermark past all other events.
State is instead kept small by storing aggregates per phone and period, never individual events.
"""
