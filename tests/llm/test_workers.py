from pathlib import Path

import numpy as np

from vecloom.llm import text as T
from vecloom.llm import workers


def used_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 / 1e6


def test_a_worker_gives_back_what_its_task_has_freed(spark):
    last = []

    class Frame:
        sparkSession = spark

        def mapInArrow(self, function, schema):
            return function

    def fill(batches):
        held = [np.ones(12_000) for _ in range(3000)]
        last.append(np.ones(12_000))  # what stays lies above what is freed
        yield len(held)

    before = used_mb()
    assert list(workers.map_arrow(Frame(), fill, "n bigint")(iter([]))) == [3000]
    assert used_mb() - before < 60


def test_a_long_text_leaves_no_long_table_behind():
    assert len(T.powers(3, 4 * T.SLICE_BYTES)) == 4 * T.SLICE_BYTES
    assert sum(len(kept) for base, kept in T._powers.items() if base == 3) <= T.SLICE_BYTES + 1
    assert T.powers(3, 5).tolist() == [1, 3, 9, 27, 81]
