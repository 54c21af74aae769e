"""What the steps of removing repeated passages send on and leave behind."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from stocktrail.llm.common import stored
from stocktrail.llm.passages import list_stretches, repeated_stretches

# Made up for the test.
TEXT = " ".join(f"sentence {i} of the letter says {i * i * 7919 % 10007}" for i in range(60))


def steps(*texts):
    docs = pa.RecordBatch.from_pydict({"text": list(texts), "doc_id": list(range(len(texts)))})
    # Every text is listed by a task of its own.
    lots = [lot for i in range(len(texts)) for lot in list_stretches(iter([docs.slice(i, 1)]))]
    return [row for batch in repeated_stretches(iter(lots)) for row in batch.to_pylist()]


def test_whole_copies_are_settled_without_their_text():
    found = steps(TEXT, TEXT, TEXT)
    assert {row["doc_id"] for row in found} == {1, 2}
    assert all(row["mask"] for row in found)
    assert sum(row["mask"].bit_count() for row in found) == 2 * (len(TEXT) - 49)


def test_stretches_that_differ_around_a_shared_gram_need_their_text():
    found = steps(TEXT, TEXT[:1000] + "#" + TEXT[1000:])
    unsettled = [row for row in found if not row["mask"]]
    assert {row["doc_id"] for row in unsettled} == {0, 1}
    assert len(unsettled) < 20
    assert steps(TEXT, TEXT.upper()) == []


def test_listing_stretches_takes_little_memory_however_much_text_comes():
    # Made-up text.
    pick = random.Random(5).choices
    batches = [pa.RecordBatch.from_pydict({"text": ["".join(pick("abcdefgh ", k=10_000)) for _ in range(100)],
                                           "doc_id": list(range(i, i + 100))}) for i in range(0, 800, 100)]
    tracemalloc.start()
    try:
        found = sum(len(lots) // 26 for batch in list_stretches(iter(batches)) for lots in batch["stretches"].to_pylist())
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 400_000
    assert most < 120 << 20


def test_a_stored_step_leaves_no_shuffled_files(spark):
    def shuffled():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {b for b in blocks.mkString(",").split(",") if b.startswith("shuffle_")}

    before = shuffled()
    assert stored(spark.range(1000).repartition(7, "id"), "numbers").count() == 1000
    # Counting shuffles one number per task; a thousand rows in seven parts would be more blocks.
    left = {b.split("_")[1] for b in shuffled() - before}
    assert len(left) <= 1
