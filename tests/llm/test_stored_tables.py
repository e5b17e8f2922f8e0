"""Disk use of intermediate tables."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.common import SHUFFLE_CLEANUP, discard, written
from quarry.llm.exact_dedup import drop_exact_duplicates
from quarry.llm.similarity_join import keep_one_of_similar, signatures
from quarry.session import require_checkpoint_dir


def test_no_shuffle_files_remain_behind_a_stored_table(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f.name for folder in folders for f in Path(folder).rglob("shuffle_*.data")}
    before, setting = files(), spark.conf.get(SHUFFLE_CLEANUP, None)
    table = written(spark.range(10_000).groupBy((F.col("id") % 1000).alias("key")).count(), "counts")
    for _ in range(50):
        if files() <= before:
            break
        time.sleep(0.1)
    assert files() <= before
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert table.count() == 1000 and table.agg(F.sum("count")).first()[0] == 10_000


def test_signatures_have_48_bits_and_linked_sets_share_one():
    rng = np.random.default_rng(3)
    for size in (5, 40, 300, 2000):
        tokens = np.unique(rng.integers(0, 2 ** 64, size, np.uint64))
        changed = np.unique(np.append(tokens[size // 10:], rng.integers(0, 2 ** 64, size // 20, np.uint64)))
        found, other = signatures(tokens, 80), signatures(changed, 80)
        assert max(found.max(), other.max()) < 2 ** 48
        assert np.intersect1d(found, other).size


def test_stored_texts_and_token_sets_go_when_no_later_step_reads_them(spark):
    folder = Path(require_checkpoint_dir(spark).removeprefix("file:"))
    texts = [" ".join(f"w{(k * (n % 20 + 1)) % 997}" for k in range(200)) + " end" * (n // 20) for n in range(60)]
    docs = written(spark.createDataFrame([(n, t) for n, t in enumerate(texts + texts[:5])], "doc_id long, text string"), "documents")
    before = set(folder.iterdir())
    single = drop_exact_duplicates(docs)
    assert single.count() == 60 and keep_one_of_similar(single).count() == 20
    left = {path.name.rpartition("-")[0] for path in set(folder.iterdir()) - before}
    assert "near-copies" in left and not left & {"collapsed", "signatures", "shared-parts", "near-sets"}
    assert docs.count() == 65


def test_only_tables_that_were_stored_are_discarded(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/input")
    given = spark.read.parquet(f"{scratch}/input")
    stored = written(given, "copy")
    path = Path(stored.inputFiles()[0].removeprefix("file://")).parent
    discard(given, stored)
    assert not path.exists() and given.count() == 3
