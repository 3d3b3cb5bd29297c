"""A training corpus from raw documents: graded, de-duplicated, redacted, mixed and packed.

    spark-submit corpus_pipeline.py <folder with documents.parquet and labels.parquet> <output path>
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import jaccard_join, mixing, ordinal_quality, packing, secrets
from marquee.session import build_session
from marquee.sources.scratch import StagedTables, collecting
from marquee.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_staged: list[StagedTables] = []


def stage(function: Stage) -> Stage:
    """A stage that first removes what the one before it has staged.

    A stage's documents are what the one before has written, so its tables are not needed any more.
    """
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        while _staged:
            _staged.pop().drop_all()
        with collecting(_staged):
            return function(spark, docs, folder)
    return run_stage


@stage
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return ordinal_quality.good_documents(docs, read_table(spark, folder, "labels"))


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 0.8 or more."""
    return jaccard_join.without_near_duplicates(docs)


@stage
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials that look live; widely copied examples stay."""
    return secrets.redact_live(docs)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks for, three times at most."""
    return mixing.mix_documents(docs)


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack what is left into sequences of 4096 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's table is written and read again."""
    tables = StagedTables(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, apply) in enumerate(STAGES):
        docs = tables.write(apply(spark, docs, sf_dir), f"stage-{number}")
        if number:
            tables.drop(f"stage-{number - 1}")
    return docs


if __name__ == "__main__":
    run(build_session(app_name="corpus"), sys.argv[1]).write.parquet(sys.argv[2])
