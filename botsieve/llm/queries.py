"""Corpus jobs over the tables of one folder, one function for each operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.llm.decontamination import find_benchmark_leaks
from botsieve.llm.near_duplicates import near_duplicates
from botsieve.llm.packing import cut_documents, pack_pieces
from botsieve.llm.periodic_runs import find_periodic_runs
from botsieve.llm.pieces import encode_documents
from botsieve.llm.quality_classifier import fit_quality, score_quality
from botsieve.llm.repeated_strings import remove_repeated_strings
from botsieve.llm.repetition_rules import judge_repetition
from botsieve.llm.secrets import scan_secrets
from botsieve.llm.sentence_spans import remove_repeated_passages
from botsieve.llm.sharding import assign_shards
from botsieve.llm.surrogates import replace_personal_data
from botsieve.llm.texts import saved
from botsieve.llm.token_alignment import align_tokens, count_links
from botsieve.session import table_path

SHARDS = [f"shard-{i:04d}" for i in range(256)]
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def read(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def model_file(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer's file, by default the piece model, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    docs = read(spark, tables_dir)
    trees = fit_quality(docs, read(spark, tables_dir, "labels").where(f"not {HELD_OUT}"))
    return score_quality(docs, trees).select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and repetition measures of every document, and whether the rules keep it."""
    return judge_repetition(read(spark, tables_dir))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and digests of every document's ids and of the text decoded from them."""
    found = encode_documents(read(spark, tables_dir), model_file())
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, by its id."""
    return assign_shards(read(spark, tables_dir).select("doc_id", "source"), SHARDS)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document, and the one of each group to keep."""
    return near_duplicates(read(spark, tables_dir))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of passwords, keys and tokens in every document."""
    return scan_secrets(read(spark, tables_dir)).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.encode("base", "UTF-8"), 256).alias("base_sha256"), "spans")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_passages(read(spark, tables_dir))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without its 400-byte strings that occur elsewhere too."""
    found = remove_repeated_strings(read(spark, tables_dir))
    text = F.make_valid_utf8(F.col("kept").cast("string"))  # a cut may leave half a character
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal data replaced by surrogates."""
    return replace_personal_data(read(spark, tables_dir), key="corpus surrogates")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with its place and the edits between them."""
    return find_benchmark_leaks(read(spark, tables_dir), read(spark, tables_dir, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """How often and where each text gets stuck on a phrase: the longest such run, and digests of all and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, (-r.start).alias("before"), (-r.period).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return find_periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), "longest.length",
        (-F.col("longest.shorter")).alias("period"), F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed", "UTF-8"), 256).alias("collapsed_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 4096."""
    pieces = cut_documents(read(spark, tables_dir), model_file("word_bpe_49k.json"))
    # stored first: in one stage with the packing, twice as many Python workers would each hold a tokenizer and its words
    return pack_pieces(saved(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "cut_documents"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the tokens of two vocabularies match in every document, and how usual its links are in the corpus."""
    aligned = align_tokens(read(spark, tables_dir), model_file("byte_bpe_50k.json"), model_file())
    digest = F.when(F.col("n_a") > 0, F.sha2(F.encode("groups", "UTF-8"), 256)).otherwise("")
    found = count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
