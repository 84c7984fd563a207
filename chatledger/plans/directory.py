"""Finding a ready-made query by its name, and setting its parameters from text."""

import inspect
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chatledger.plans import batch, insights, parsing, records, streams, upkeep


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of the query modules."""
    return {
        name: function
        for module in (parsing, records, batch, streams, upkeep, insights)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parameters(query: Callable, texts: Mapping[str, str]) -> dict:
    """Read each text as the type of that parameter's default; lists are separated by commas."""
    defaults = {
        name: each.default for name, each in inspect.signature(query).parameters.items()
    }

    def read(name: str, text: str, like: object) -> object:
        match like:
            case datetime():
                return datetime.fromisoformat(text)
            case tuple():
                return tuple(read(name, part, like[0]) for part in text.split(","))
            case bool():
                return text.lower() == "true"
            case int() | str():
                return type(like)(text)
        raise ValueError(
            f"{query.__name__} has no parameter {name!r} that can be given as text"
        )

    return {name: read(name, text, defaults.get(name)) for name, text in texts.items()}
