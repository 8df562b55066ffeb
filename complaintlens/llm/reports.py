"""The corpus jobs over a data folder's ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.

Each takes the session and the folder and returns one row for each document, piece or page.
Tokenizer files are looked up in ``tokenizers``, by default the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm.decontamination import find_contamination
from complaintlens.llm.extraction import extract_text
from complaintlens.llm.language import detect_language, train_language_model
from complaintlens.llm.line_duplicates import remove_repeated_lines
from complaintlens.llm.near_duplicates import near_duplicates
from complaintlens.llm.packing import pack_documents
from complaintlens.llm.personal_data import KINDS, find_personal_data, train_personal_data_model
from complaintlens.llm.quality import apply_quality_rules, train_quality_model
from complaintlens.llm.repeats import remove_repeats
from complaintlens.llm.sharding import shard_by_bytes
from complaintlens.llm.token_files import read_token_files, write_token_files
from complaintlens.session import work_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of near-equal bytes: each document's shard and its place there."""
    dealt = shard_by_bytes(table(spark, data_dir, "documents"), shards=8)
    return dealt.select(
        "doc_id",
        F.col("shard_size").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80 % alike."""
    return near_duplicates(table(spark, data_dir, "documents"), words=2, percent=80)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document repeat earlier ones, and a digest of what is left."""
    kept = remove_repeated_lines(table(spark, data_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return kept.select("doc_id", "n_lines", "n_removed", "n_links", F.length(text).cast("long").alias("kept_chars"), F.sha2(F.encode(text, "UTF-8"), 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and the quality model's verdict on each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learnt from three quarters of them; the rest is marked ``held_out``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 4 == 2)
    model = train_language_model(docs.where("NOT held_out"))
    return detect_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in passages of 13 words that earlier documents hold."""
    kept = remove_repeats(table(spark, data_dir, "documents"), width=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where each document lies in training sequences of 4096 ids."""
    pieces = pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers), end_id=1, capacity=4096)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_file_index(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write token files of all documents and read each document's ids back from them."""
    path = work_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that each document holds ten words in a row of, and the words hit."""
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), words=10)
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.last_word - s.first_word).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.encode(F.array_join("items", ","), "UTF-8"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_text(table(spark, data_dir, "pages")).select("page_id", "url", "text", "n_chars")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and places of the rules' finds, and all places."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, train_personal_data_model(docs))
    ruled = F.filter("spans", lambda s: s.ruled)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter(ruled, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.encode(listed(ruled), "UTF-8"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
