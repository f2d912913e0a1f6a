"""Registry of source systems that deliver subscriber files. Onboarding a source only requires a new entry."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from tollbook.rules import DEFAULT_FILE_PREFIXES, DEFAULT_PRIORITIES
from tollbook.schemas import PHONE
from tollbook.sources.delimited import (
    SUBSCRIBER_HEADERS,
    FileSpec,
    header_patterns,
    subscriber_file_spec,
)


@dataclass(frozen=True)
class FileSource:
    """A source system whose file names start with ``prefix``. The highest ``priority`` supplies the master record.

    ``headers`` maps each canonical column to its sanitized header names. The mapping applies only to this source's
    files, and unmapped columns are null.
    """

    name: str
    prefix: str
    priority: int = 0
    headers: Mapping[str, Sequence[str]] = field(
        default_factory=SUBSCRIBER_HEADERS.copy
    )

    def __post_init__(self) -> None:
        if not re.fullmatch("[A-Z0-9_]+", self.name):
            raise ValueError(
                f"A source's name consists of capitals, digits and '_': {self.name!r}"
            )
        if not {PHONE} <= self.headers.keys() <= SUBSCRIBER_HEADERS.keys():
            raise ValueError(
                f"The headers of {self.name} must map {PHONE}, and only {', '.join(SUBSCRIBER_HEADERS)}"
            )
        for column, aliases in self.headers.items():
            if (
                isinstance(aliases, str)
                or not aliases
                or not all(re.fullmatch(r"\w+", alias) for alias in aliases)
            ):
                raise ValueError(
                    f"{column} of {self.name} needs a list of names, with _ for spaces and punctuation"
                )


DEFAULT_SOURCES = tuple(
    FileSource(name, prefix, DEFAULT_PRIORITIES[name])
    for name, prefix in DEFAULT_FILE_PREFIXES.items()
)


def build_file_kind(
    sources: Sequence[FileSource], delimiters: tuple[str, ...]
) -> FileSpec:
    """Build a file spec that reads all sources in one scan and detects which of ``delimiters`` each file uses."""
    prefixes = {source.name: source.prefix for source in sources}
    if not sources or len(set(prefixes.values())) < len(sources):
        raise ValueError(
            "There must be sources, each with a name and a prefix of its own"
        )
    patterns_by_source = {
        source.name: header_patterns(source.headers) for source in sources
    }
    return replace(
        subscriber_file_spec(prefixes, delimiters=delimiters),
        own_columns=patterns_by_source,
    )
