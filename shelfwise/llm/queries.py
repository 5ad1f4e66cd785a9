"""The training-data queries, ``(spark, folder) -> DataFrame``, over the tables in a folder.

Each applies one operator, with its production settings, to a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (
    alignment,
    collocations,
    language,
    licenses,
    mixing,
    neighbours,
    packing,
    quality_model,
    quality_rules,
    secret_scan,
    simhash,
    token_files,
    url_filter,
)
from shelfwise.llm.texts import held_out
from shelfwise.session import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by URL rules, else by whether its host mostly serves thin pages."""
    pages = _table(spark, folder, "pages")
    hosts = url_filter.thin_hosts(
        pages.select(url_filter.url_host(F.col("url")).alias("host"), "html"),
        min_bytes=1500, share=0.25)
    return url_filter.judge_urls(pages, hosts)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, read them back and give each document's checksum."""
    target = new_run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, folder, "documents"), target)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents that name theirs."""
    docs = _table(spark, folder, "documents")
    model = language.train(language.training_sample(docs.where(~held_out())))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into 1024-token sequences."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), size=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets each document holds, and where."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The counts that the quality rules look at, and which documents they keep."""
    return quality_rules.quality_report(_table(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, learned from two thirds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_model.train_on(
        docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources with weights 5, 2, 1."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in each document."""
    return alignment.align_tokenizers(_table(spark, folder, "documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations.collocations(_table(spark, folder, "documents"), min_count=100, top=2000)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names, and where its plain license names stand."""
    places = F.col("base_places")
    return licenses.find_licenses(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.get(places, F.lit(0)).cast("long").alias("first_word"), F.try_element_at(places, F.lit(-1)).cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
