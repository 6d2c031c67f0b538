"""Split training passes over a sharded corpus into steps.

Each pass reshuffles a shard's documents and distributes them evenly across its steps. A step's batch is the union of
every shard's documents for that step, so batch size grows with the corpus while the number of steps per pass stays
fixed. The schedule depends only on the seed and the shard sizes, so training can resume from any step.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np


def _count_documents_before_step(
    step: int, steps_per_pass: int, shard_size: int
) -> int:
    return -(-step * shard_size // steps_per_pass)


@dataclass(frozen=True)
class StepPlan:
    """The number of steps per pass and the number of shards of each size."""

    steps_per_pass: int
    shards_by_size: Mapping[int, int]

    @classmethod
    def of(cls, shards_by_size: Mapping[int, int], steps_per_pass: int) -> "StepPlan":
        """Create a plan, capping ``steps_per_pass`` at the largest shard size to avoid empty steps."""
        return cls(min(steps_per_pass, max(shards_by_size, default=1)), shards_by_size)

    @property
    def documents(self) -> int:
        """The number of documents in one pass."""
        return self.documents_seen(self.steps_per_pass)

    def documents_seen(self, num_steps: int) -> int:
        """Return the number of documents processed in the first ``num_steps`` steps, which may span several passes."""
        size_counts = self.shards_by_size.items()
        return sum(
            count * _count_documents_before_step(num_steps, self.steps_per_pass, size)
            for size, count in size_counts
        )


def iter_step_schedule(
    shard_size: int, steps: range, steps_per_pass: int, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (zero-based pass index, document indices in the shard, step of each document) per pass in ``steps``."""
    start, stop = (
        _count_documents_before_step(step, steps_per_pass, shard_size)
        for step in (steps.start, steps.stop)
    )
    for pass_index in range(start // shard_size, -(-stop // shard_size)):
        positions = np.arange(
            max(start, pass_index * shard_size),
            min(stop, (pass_index + 1) * shard_size),
        )
        order = np.random.default_rng([seed, pass_index]).permutation(shard_size)
        yield pass_index, order[
            positions % shard_size
        ], positions * steps_per_pass // shard_size
