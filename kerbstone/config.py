"""Load rule overrides from TOML for releases with different codes, valid ranges or geographic coverage.

The file only needs the settings that differ from the preset::

    sentinels = [-1, 99]
    speeds = [30, 50, 80]

    [box]
    latitude = [51.4, 55.5]

    [ranges]
    age_of_casualty = [0, 115]

    [column_sentinels]
    engine_capacity_cc = [-1]
"""

import tomllib
from dataclasses import fields, replace

from kerbstone.preset import ROAD_RULES
from kerbstone.rules import Range, Rules


def parse_rules(text: str, base: Rules = ROAD_RULES) -> Rules:
    """Apply TOML overrides to the base rules. Lists replace the base values; tables are merged by key."""
    settings = tomllib.loads(text)
    if unknown := settings.keys() - {field.name for field in fields(Rules)}:
        raise ValueError(f"Unknown rule settings: {', '.join(sorted(unknown))}")

    def parse_ranges(section: str) -> dict[str, Range]:
        return {
            column: Range(column, low, high)
            for column, (low, high) in settings.get(section, {}).items()
        }

    sentinel_overrides = {
        column: tuple(codes)
        for column, codes in settings.get("column_sentinels", {}).items()
    }
    return replace(
        base,
        **{
            name: tuple(settings[name])
            for name in ("sentinels", "context", "categorical")
            if name in settings
        },
        speeds=replace(
            base.speeds, allowed=tuple(settings.get("speeds", base.speeds.allowed))
        ),
        box=replace(base.box, **parse_ranges("box")),
        ranges=tuple(
            (
                {rule.column: rule for rule in base.ranges} | parse_ranges("ranges")
            ).values()
        ),
        column_sentinels={**base.column_sentinels, **sentinel_overrides},
    )
