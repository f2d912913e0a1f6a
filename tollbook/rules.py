"""Business rules: subscriber source systems, source priorities and weekly qualification criteria."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class SourceSystem:
    """A source system that provides subscriber records.

    ``feed`` is its table name. ``columns`` maps the source string columns, in stored order, to their canonical names.
    """

    name: str
    feed: str
    columns: Mapping[str, str]


# Source systems that are also available as Parquet feeds. Delimited files may come from other systems too.
SOURCE_SYSTEMS = (
    SourceSystem(
        "A",
        "subscribers_a",
        {
            "location_name": "region",
            "cell_number": "cell_phone_number",
            "sim_activation_date": "sim_activation_date",
            "first_name": "first_name",
            "last_name": "last_name",
            "birthday": "date_of_birth",
        },
    ),
    SourceSystem(
        "B",
        "subscribers_b",
        {
            "activate": "sim_activation_date",
            "given_name": "first_name",
            "city": "region",
            "cell": "cell_phone_number",
            "birth_date": "date_of_birth",
            "surname": "last_name",
        },
    ),
    SourceSystem(
        "C",
        "subscribers_c",
        {
            "cellno": "cell_phone_number",
            "firstname": "first_name",
            "lastname": "last_name",
            "area": "region",
            "simdate": "sim_activation_date",
        },
    ),
)

# File name prefix for each source system.
DEFAULT_FILE_PREFIXES = {source.name: source.feed for source in SOURCE_SYSTEMS}

# The source with the highest priority supplies the master record.
DEFAULT_PRIORITIES = {"A": 1, "B": 0, "C": 0}
STRICT_PRIORITIES = {"A": 2, "B": 1, "C": 0}

# Minimum weekly revenue for a subscriber to qualify for the campaign reward.
DEFAULT_THRESHOLD = Decimal(30)

# Usage files normally arrive the night after their events.
TYPICAL_DELAY_DAYS = 1
# Range of days from event to arrival that is plausible without clock skew. A switch may be a time zone ahead.
PLAUSIBLE_DELAY_DAYS = (-1, 365)

# Placeholders entered manually when the real value is unknown.
PLACEHOLDER_PHONES = ("", "0000000000")
PLACEHOLDER_NAMES = ("na", "n/a")
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)

# Week-ending dates used as columns in the predefined pivot. The last is the test week for the predefined predictions.
CAMPAIGN_SUNDAYS = tuple(
    date(2024, 11, 10) + timedelta(weeks=week) for week in range(13)
)


@dataclass(frozen=True)
class Rules:
    """Business rule settings for a pipeline run.

    With ``decimal_comma``, a revenue value like ``12,50`` is parsed as 12.50; otherwise it defaults to 0.
    """

    threshold: Decimal = DEFAULT_THRESHOLD
    priorities: Mapping[str, int] = field(default_factory=DEFAULT_PRIORITIES.copy)
    decimal_comma: bool = False


DEFAULT_RULES = Rules()
