"""The bitmap of recurring hashes, on hashes made up for the test."""

import numpy as np

from pricelens.llm import sketch


def test_only_hashes_that_recur_fill_the_bitmap(spark):
    """Different hashes that agree in their first 29 bits aren't taken for the same one."""
    once, twice = np.random.default_rng(1).integers(0, 1 << 64, (2, 5000), dtype=np.uint64)
    close = once ^ np.uint64(1 << 32)

    def hashes(batches):
        for batch in batches:
            for row in batch.column("id").to_pylist():
                yield [np.concatenate([once, twice]), np.concatenate([close, twice])][row]

    [bits] = sketch.load(sketch.recurring(spark.range(0, 2, 1, 2), hashes))
    assert sketch.recurs(bits, twice).all()
    assert sketch.recurs(bits, np.concatenate([once, close])).mean() < 0.5


def test_the_bitmap_of_nothing_holds_nothing(spark):
    [bits] = sketch.load(sketch.recurring(spark.range(0), lambda batches: iter(())))
    assert not sketch.recurs(bits, np.arange(100, dtype=np.uint64) << np.uint64(57)).any()
