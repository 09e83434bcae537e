"""Ready-to-run jobs over a folder of corpus tables: ``(spark, data_dir) -> DataFrame``.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``),
``embeddings`` (``vec_id``, ``embedding``), ``pages`` (``page_id``, ``url``), ``labels`` (``doc_id``,
``quality``) and ``benchmark`` (``item_id``, ``text``) as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.jaccard import near_duplicates
from tablelens.llm.language import held_out, identify_language, learn_filters
from tablelens.llm.lexical_search import search_documents
from tablelens.llm.line_spread import remove_widespread_lines
from tablelens.llm.mixing import mix_sources
from tablelens.llm.neighbours import nearest_neighbours
from tablelens.llm.packing import pack_documents
from tablelens.llm.phrase_index import find_passages
from tablelens.llm.quality import score_quality
from tablelens.llm.substrings import remove_repeated_passages
from tablelens.llm.url_filter import filter_urls

# Host, path and action of the rules that judge page URLs.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of each vector whose id is divisible by 100."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("id") % 100 == 0)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return filter_urls(read(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources show."""
    return remove_widespread_lines(read(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of
    its ids."""
    pieces = pack_documents(read(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from those that are not held out."""
    documents = read(spark, data_dir, "documents")
    filters = learn_filters(documents.where(~held_out()))
    return identify_language(documents.select("doc_id", "text"), filters).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated so that each source weighs the square root of its size, shuffled."""
    return mix_sources(read(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, the threshold
    of its language, and whether it is kept."""
    trusted = read(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")
    return score_quality(read(spark, data_dir, "documents"), trusted).select(
        "doc_id", "lang", "perplexity", "threshold", "keep")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many lie in passages of 20 or more words that occur earlier,
    and a digest of the others."""
    kept = remove_repeated_passages(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_duplicates(read(spark, data_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in runs of ten words of the benchmark, and the items
    that these come from."""
    found = find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that score highest for the words of each benchmark item."""
    return search_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
