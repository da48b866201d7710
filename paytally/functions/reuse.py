"""Memoize column expressions for reuse across query plans."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column

Arguments = ParamSpec("Arguments")
Expressions = TypeVar("Expressions")


def reusable(
    build: Callable[Arguments, Expressions],
) -> Callable[Arguments, Expressions]:
    """Memoize the expressions that `build` returns. Calls with a `Column` argument bypass the cache.

    Each operation in an expression takes several JVM calls, which adds noticeable latency in jobs that
    rebuild their plan for every micro-batch or load. Columns are immutable and not tied to a session, but they
    are backed by JVM objects, so the cache is keyed by Spark context.
    """

    @lru_cache(maxsize=256)
    def cached_build(
        _context: SparkContext, *args: Arguments.args, **kwargs: Arguments.kwargs
    ) -> Expressions:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Expressions:
        if any(isinstance(argument, Column) for argument in (*args, *kwargs.values())):
            return build(*args, **kwargs)
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
