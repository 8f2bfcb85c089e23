"""Corpus preprocessing pipeline: filter toxic content, deduplicate, decontaminate and tokenize.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the directory containing the
auxiliary `labels` and `benchmark` tables. All stages except the last preserve their input columns.
See each stage's operator for its handling of null, empty and long texts, duplicate rows and empty
tables.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relist.llm import queries
from relist.llm.decontamination import find_contamination
from relist.llm.frames import Corpus
from relist.llm.line_dedup import dedup_lines
from relist.llm.near_dedup import drop_near_duplicates
from relist.llm.toxicity import score_toxicity
from relist.session import build_session
from relist.sources.folders import new_folder, save_parquet, write_new


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents it flags."""
    corpus = Corpus(docs)
    model = queries.train_toxicity_model(spark, docs, sf_dir)
    scored_df = score_toxicity(corpus.rows, model, text_col=corpus.name("text"))
    return corpus.restore(scored_df.filter("NOT is_toxic"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute `n_chars`."""
    corpus = Corpus(docs)
    text_col = corpus.name("text")
    deduped_df = dedup_lines(
        corpus.rows, id_col=corpus.name("doc_id"), text_col=text_col
    )
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            corpus.name("n_chars"), F.length(text_col).cast("long")
        )
    return corpus.restore(deduped_df)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Empty documents form one cluster."""
    return drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, max_distance=queries.MAX_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    corpus = Corpus(docs)
    benchmark_df = queries.read(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        corpus.rows,
        benchmark_df,
        window_words=queries.WINDOW_WORDS,
        text_col=corpus.name("text"),
    )
    return corpus.restore(flagged_df.filter("NOT contaminated"))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token ids, with digests of the ids and the decoded text."""
    return queries.tokenize_round_trip(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_new(stage(spark, docs, sf_dir), new_folder(spark, name)).rows
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    args = parser.parse_args()
    save_parquet(run(build_session("corpus pipeline"), args.data_dir), args.output_dir)


if __name__ == "__main__":
    main()
