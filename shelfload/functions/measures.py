"""Expressions that parse weights, dimensions and counts from lowercase text. Unrecognized input yields null."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    when,
)

# Map each unit's regex to its conversion factor to grams or centimetres.
GRAMS_PER_UNIT = {
    "mg|milligrams?": 0.001,
    "g|gr|grams?": 1.0,
    "kgs?|kilos?|kilograms?": 1000.0,
    "oz|ounces?": 28.349523125,
    "lbs?|pounds?": 453.59237,
}
CENTIMETRES_PER_UNIT = {
    "mm|millimet(er|re)s?": 0.1,
    "cm|centimet(er|re)s?": 1.0,
    "m|met(er|re)s?": 100.0,
    "in|inch|inches": 2.54,
    "ft|foot|feet": 30.48,
}

_NUMBER_PATTERN = r"(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+)"
# In the weight and dimensions patterns, group 1 captures the amount and group 2 the unit.
_WEIGHT_PATTERN = rf"^\s*([0-9]{{1,3}}(?:,[0-9]{{3}})++(?:\.[0-9]+)?|{_NUMBER_PATTERN})\s*([a-z]*)\.?\s*$"
_DIMENSIONS_PATTERN = rf"^\s*({_NUMBER_PATTERN}(?:\s*[x×]\s*{_NUMBER_PATTERN}){{0,2}}|\[{_NUMBER_PATTERN}(?:,\s*{_NUMBER_PATTERN}){{0,2}}\])\s*([a-z]*)\.?\s*$"
_COUNT_PATTERN = r"^\s*(?:pack of\s+)?([0-9]+)(?:\.0+)?[\s-]*(?:counts?|ct|packs?|pcs|pieces?|items?)?\s*$"


def grams(text: Column, default_unit: Column) -> Column:
    """Parse a weight such as '3 lb' or '26kg' into grams, using `default_unit` if no unit is given."""
    amount = translate(regexp_extract(text, _WEIGHT_PATTERN, 1), ",", "").try_cast(
        "double"
    )
    return amount * _unit_conversion_factor(
        regexp_extract(text, _WEIGHT_PATTERN, 2), default_unit, GRAMS_PER_UNIT
    )


def parse_dimensions_cm(text: Column, default_unit: Column) -> Column:
    """Parse up to three dimensions from '10 x 4.5 x 2 inches' or a JSON array. Unitless values use `default_unit`."""
    dims = regexp_extract_all(
        regexp_extract(text, _DIMENSIONS_PATTERN, 1), lit(_NUMBER_PATTERN), 0
    )
    factor = _unit_conversion_factor(
        regexp_extract(text, _DIMENSIONS_PATTERN, 2), default_unit, CENTIMETRES_PER_UNIT
    )
    return when(
        text.rlike(_DIMENSIONS_PATTERN) & factor.isNotNull(),
        transform(dims, lambda n: n.cast("double") * factor),
    )


def parse_item_count(text: Column) -> Column:
    """Parse an integer count from text such as '6', '12 count' or 'pack of 3'."""
    return regexp_extract(text, _COUNT_PATTERN, 1).try_cast("bigint")


def _unit_conversion_factor(
    parsed_unit: Column, default_unit: Column, factors: Mapping[str, float]
) -> Column:
    unit = when(parsed_unit != "", parsed_unit).otherwise(default_unit)
    return coalesce(
        *(
            when(unit.rlike(f"^({pattern})$"), factor)
            for pattern, factor in factors.items()
        )
    )
