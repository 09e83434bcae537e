"""From raw documents to packed token sequences for training.

Each stage takes ``(spark, docs, data_dir)``, where ``docs`` is what the stage before it kept, and
returns a DataFrame.  ``run`` stores the result of every stage before the next one reads it.

All stages but the last return the columns that they were given.  Null and empty texts have no
language and go with the first stage; later stages keep them.  Repeated rows are near duplicates of
each other, so one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.jaccard import near_duplicates
from tablelens.llm.language import UNKNOWN, identify_language, learn_filters
from tablelens.llm.line_spread import remove_widespread_lines
from tablelens.llm.mixing import mix_sources
from tablelens.llm.packing import pack_documents
from tablelens.llm.queries import read, tokenizer_file
from tablelens.operators.relate import null_safe_join
from tablelens.session import write_table

# Share of a text's letter trigrams that must be usual in its language.
MIN_LANGUAGE_SCORE = 0.3


COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _beside_own_columns(stage):
    """Let a stage work while the columns that it doesn't know have other names, so that none of
    them meets a column that the stage makes."""

    @wraps(stage)
    def kept(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        hidden = {name: f"__own_{i}" for i, name in enumerate(docs.columns) if name not in COLUMNS}
        done = stage(spark, docs.withColumnsRenamed(hidden), data_dir)
        return done.withColumnsRenamed({new: old for old, new in hidden.items()})

    return kept


@_beside_own_columns
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the corpus' languages."""
    judged = identify_language(docs, learn_filters(docs))
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(*docs.columns)


@_beside_own_columns
def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that many sources show, and the documents that had nothing else."""
    cleaned = remove_widespread_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.trim("text") == "")
    return cleaned.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@_beside_own_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id."""
    kept = near_duplicates(docs).where("is_first").select("doc_id", "text_hash").distinct()
    rows = null_safe_join(docs.withColumn("text_hash", F.xxhash64("text")), kept, ["doc_id", "text_hash"], "left_semi")
    return rows.dropDuplicates(["doc_id", "text_hash"]).select(*docs.columns)


@_beside_own_columns
def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that each source weighs the square root of its size, and shuffle."""
    return mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the token stream of all documents into sequences of 2048 tokens; one row per piece."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", drop_boilerplate_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of the folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
