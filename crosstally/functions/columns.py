"""Column expression helpers that are safe for column names taken from spreadsheet headers."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    return F.col(quote_identifier(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def reserve_unique_name(base_name: str, used_names: set[str]) -> str:
    """Return ``base_name``, with the lowest free suffix if needed, and add it to the lowercase ``used_names`` set."""
    candidates = itertools.chain(
        [base_name], (f"{base_name}_{n}" for n in itertools.count(2))
    )
    name = next(
        candidate for candidate in candidates if candidate.lower() not in used_names
    )
    used_names.add(name.lower())
    return name


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def array_literal(values: Sequence[object], element_type: str) -> Column:
    """Build a constant array as a single plan node; ``lit`` would create one node per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive ``select`` or ``withColumn`` expression so downstream filters reuse its result.

    Predicate pushdown inlines the projected expression into each filter, so every filter would
    recompute it. Spark cannot inline the output of a generator.
    """
    return F.explode(F.array(expression))


def row_hash(schema: StructType, seed: int = 0) -> Column:
    """Compute a 64-bit hash of the schema's columns. Unlike Spark's built-in hash, it is sensitive to null positions."""
    hash_inputs = [F.lit(seed)]
    for field in schema:
        value = column(field.name)
        hash_inputs += [
            value.isNull(),
            F.to_json(value) if "map<" in field.dataType.simpleString() else value,
        ]
    return F.xxhash64(*hash_inputs)


def total(values: Column | str) -> Column:
    """Sum a group, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))
