"""One fit for several tuning candidates.

A candidate that asks for less of the same model, fewer trees or levels, is a part of
the model that asks for most. Such candidates share one fit, of the greatest of each value.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from threading import Lock

from pyspark.ml import Estimator, Model


class SharedFits:
    """Gives ``(index, model)`` of each candidate, in any order and to several threads at once.

    Candidates that differ in the ``shared`` parameters alone are fitted once.
    ``parts(model, wanted)`` cuts that model: ``wanted`` holds each candidate's values
    of ``shared`` by its index, and so does the result with the models.
    """

    def __init__(
        self,
        estimator: Estimator,
        dataset,
        param_maps,
        shared: tuple[str, ...],
        parts: Callable[[Model, dict[int, tuple]], dict[int, Model]],
    ):
        self.estimator, self.dataset, self.parts = estimator, dataset, parts
        self.shared = [estimator.getParam(name) for name in shared]
        groups: dict[frozenset, dict[int, tuple]] = {}
        for i, params in enumerate(param_maps):
            others = frozenset((p, v) for p, v in params.items() if p not in self.shared)
            groups.setdefault(others, {})[i] = tuple(params.get(p, estimator.getOrDefault(p)) for p in self.shared)
        # The first candidate of a group makes its fit.
        self.groups = {next(iter(wanted)): (dict(others), wanted) for others, wanted in groups.items()}
        self.fits = {first: Future() for first in self.groups}
        self.source = {i: first for first, (_, wanted) in self.groups.items() for i in wanted}
        # The fits come first: a candidate that waits for one never holds it up.
        self.order = iter([*self.groups, *(i for i in range(len(param_maps)) if i not in self.groups)])
        self.lock = Lock()

    def _fit(self, first: int) -> dict[int, Model]:
        others, wanted = self.groups[first]
        greatest = {p: max(values) for p, values in zip(self.shared, zip(*wanted.values()))}
        return self.parts(self.estimator.fit(self.dataset, {**others, **greatest}), wanted)

    def __iter__(self):
        return self

    def __next__(self) -> tuple[int, Model]:
        with self.lock:
            index = next(self.order)
        if index in self.fits:
            try:
                self.fits[index].set_result(self._fit(index))
            except BaseException as error:
                self.fits[index].set_exception(error)
        return index, self.fits[self.source[index]].result()[index]
