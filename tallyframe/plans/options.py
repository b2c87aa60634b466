"""Build profile jobs from string options supplied on the command line or in a request table."""

from __future__ import annotations

import re
from collections.abc import Mapping
from datetime import date
from typing import Any

from tallyframe.errors import InvalidOption
from tallyframe.plans.job import ProfileJob
from tallyframe.sources.selectors import (
    DaySource,
    Source,
    SqlSource,
    TableSource,
    utc_today,
)

INPUT_MODES = ("SQL", "TABLE", "OFFSET")
REQUIRED_OPTIONS = ("input_mode", "date_column", "org_id", "dataset_id", "output_path")
DEFAULTS = {"frequency": "D", "offset_timezone": "UTC"}
OFFSET_PATTERN = r"[+-]?[0-9]+"


def job_from_options(
    options: Mapping[str, str | None], **job_kwargs: Any
) -> ProfileJob:
    """Build a job from string ``options``, passing ``job_kwargs`` through to ``ProfileJob``.

    ``input_mode`` selects the source; options for other modes are ignored:

    * ``SQL``: ``input_sql``.
    * ``TABLE``: ``input_table``.
    * ``OFFSET``: ``input_offset``, ``offset_table``, ``offset_timezone`` and ``today_override``.
    """
    config = {
        **DEFAULTS,
        **{name: value for name, value in options.items() if value is not None},
    }
    for name in REQUIRED_OPTIONS:
        if name not in config:
            raise InvalidOption("missing_option", f"the job needs a {name}")
    return ProfileJob(
        source=_source(config),
        date_column=config["date_column"],
        org_id=config["org_id"],
        dataset_id=config["dataset_id"],
        output_path=config["output_path"],
        frequency=config["frequency"],
        segments=config.get("segment_columns"),
        **job_kwargs,
    )


def _source(config: Mapping[str, str]) -> Source:
    mode = config["input_mode"]
    if mode not in INPUT_MODES:
        raise InvalidOption(
            "unknown_mode", f"input mode {mode!r} is not one of {INPUT_MODES}"
        )
    if mode == "SQL":
        return SqlSource(config.get("input_sql"))
    if mode == "TABLE":
        return TableSource(config.get("input_table"))
    return DaySource(
        table=config.get("offset_table"),
        offset=_parse_offset(config.get("input_offset")),
        timezone=config["offset_timezone"],
        today=_parse_today(config.get("today_override")),
    )


def _parse_offset(text: str | None) -> int | None:
    if text is not None and not re.fullmatch(OFFSET_PATTERN, text):
        raise InvalidOption(
            "bad_offset", f"offset {text!r} is not a whole number of days"
        )
    return None if text is None else int(text)


def _parse_today(text: str | None) -> date:
    if text is None:
        return utc_today()
    try:
        today = date.fromisoformat(text)
    except ValueError:
        today = None
    if today is None or today.isoformat() != text:
        raise InvalidOption(
            "bad_today", f"{text!r} is not a date written as YYYY-MM-DD"
        )
    return today
