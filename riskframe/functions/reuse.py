"""Cache column expressions for reuse across query plans."""

from collections.abc import Callable
from functools import wraps

from pyspark import SparkContext


def built_once[**P, R](build: Callable[P, R]) -> Callable[P, R]:
    """Memoize an expression builder whose arguments are plain Python values.

    Every node of a column expression costs several JVM calls, which adds up to nearly a second
    for the curation rules. Columns are immutable and not bound to a DataFrame, so all plans in
    the same JVM can share them. Callers must not mutate a returned container.
    """
    cache: dict[tuple[int, str], R] = {}

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        key = id(SparkContext._jvm), repr((args, kwargs))
        if key not in cache:
            cache[key] = build(*args, **kwargs)
        return cache[key]

    return wrapper
