"""The corpus operators applied to whole tables: each job takes ``(spark, tables_folder)``.

Jobs return compact columns (counts, spans, checksums) derived from what the operators
return, so that a run can be compared with another one without comparing texts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playlens.llm import (
    disclosure,
    language_model,
    minhash_dedup,
    mixing,
    packing,
    quality_rules,
    radix_dedup,
    secret_scan,
    simhash_dedup,
    token_blocks,
    web_archives,
)
from playlens.llm.tokens import tokenizer_path
from playlens.session import scratch_path, ship_package
from playlens.sources.tables import read_table

#: Tokenizer files, with the ids that end a document.
WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 1
BYTE_TOKENIZER, BYTE_END = "byte_bpe_50k.json", 2


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and the default policy's verdict on every document."""
    ledger = quality_rules.evaluate_rules(read_table(spark, tables, "documents"))
    base = F.lit(quality_rules.rule_mask(quality_rules.BASE_RULES)).cast("long")
    policy = quality_rules.DEFAULT_POLICY
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.col("failures").bitwiseAND(base) != 0).alias("base_failed"),
        quality_rules.passes(F.col("failures"), policy).alias("kept"),
        "failures", F.lit(policy.version).alias("policy"))


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials and keys in every document: counts of the base kinds and all spans."""
    found = secret_scan.scan(read_table(spark, tables, "documents"))
    base = secret_scan.BASE_RULES
    count = lambda i: F.size(F.filter("secrets", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(base)],
        F.sha2(secret_scan.span_text(F.filter("secrets", lambda s: s["kind"] < len(base))), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("secrets")).alias("spans"))


@F.arrow_udf(T.StringType())
def sha256_hex(data: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in data], pa.string())


def find_exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy that stays in its group of equal texts."""
    ship_package(spark)
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    docs = docs.withColumn("text_sha256", sha256_hex(radix_dedup.folded_bytes("text")))
    marked = radix_dedup.mark_copies(docs, carry=["doc_id", "text_sha256"])
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "row.text_sha256")


def find_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id among its near copies."""
    grouped = simhash_dedup.group_near_copies(read_table(spark, tables, "documents"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_overlapping_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the smallest id among those it shares most of its word shingles with."""
    grouped = minhash_dedup.group_near_copies(read_table(spark, tables, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def archive_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all web pages to packaged archives and describe the records read back from them."""
    folder = scratch_path(spark, "archives")
    web_archives.write_packages(read_table(spark, tables, "pages"), folder)
    page = lambda name: F.expr(f"try_cast(substring({name}, {len(web_archives.RECORD_ID) + 1}) as bigint)")
    return web_archives.read_packages(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def pack_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's tokens placed in training sequences, a row per piece."""
    packed = packing.pack(read_table(spark, tables, "documents"), tokenizer_path(WORD_TOKENIZER), WORD_END)
    return packed.select("doc_id", "start", F.expr("octet_length(ids) div 4").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def store_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write every document's tokens to binary shards and describe the documents read back."""
    folder = scratch_path(spark, "tokens")
    token_blocks.write_tokens(read_table(spark, tables, "documents"), folder, tokenizer_path(BYTE_TOKENIZER), BYTE_END)
    return token_blocks.read_tokens(spark, folder).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from every document."""
    found = mixing.words_taken(mixing.mix(read_table(spark, tables, "documents")))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document, and the terms that give it away."""
    found = disclosure.find_personal_data(read_table(spark, tables, "documents"))
    names = F.array(*[F.lit(kind) for kind in disclosure.KINDS])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(disclosure.KINDS[:disclosure.FORMS])],
                        F.sha2(text(F.filter("spans", lambda s: s["kind"] < disclosure.FORMS)), 256).alias("base_sha256"),
                        text(F.col("spans")).alias("spans"))


def score_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The log-probability of every document by a model of six sevenths of them, beside that by word counts alone."""
    encoded = language_model.encode(read_table(spark, tables, "documents"))
    held_out = F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = language_model.train(encoded.where(~held_out))
    scored = language_model.score(encoded, model)
    every_word = F.log10(F.lit(float(model.n_tokens + model.n_words + 1)))
    return scored.select(F.col("id").alias("doc_id"), held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                         (F.col("log_counts") - F.col("n_tokens") * every_word).alias("base_score"), "score")
