"""Test that operators that write intermediate tables return the same rows after task retries."""

import random
from concurrent.futures import ThreadPoolExecutor

from pyspark import TaskContext

from relist.llm.line_dedup import dedup_lines
from relist.llm.near_dedup import find_near_duplicate_groups
from relist.llm.sharding import assign_shards
from relist.llm.token_counts import count_tokens
from relist.sources import folders
from tests.llm.made_up import (
    replace_random_words,
    collect_sorted,
    create_documents_df,
    random_sentence,
)


def test_results_unchanged_when_every_write_task_is_retried(
    spark, tokenizer, monkeypatch
):
    rng = random.Random(2)
    originals = [random_sentence(rng, 200) for _ in range(5)]
    docs_df = create_documents_df(
        spark,
        [
            replace_random_words(rng, text, n % 2)
            for n, text in enumerate(originals * 6)
        ],
    )
    operators = [
        lambda: dedup_lines(docs_df),
        lambda: find_near_duplicate_groups(docs_df),
        lambda: assign_shards(docs_df, 4),
        lambda: count_tokens(docs_df, tokenizer, chunk_chars=300),
    ]

    def run_operators():
        with ThreadPoolExecutor() as pool:
            return list(pool.map(lambda run: collect_sorted(run()), operators))

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost for the test")

    def save_with_injected_failure(df, *args, save=folders.save_parquet):
        save(df.mapInArrow(fail_once, df.schema), *args)

    baseline = run_operators()
    monkeypatch.setattr(folders, "save_parquet", save_with_injected_failure)
    assert run_operators() == baseline
