"""Corpus operators bound to a data folder, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netpulse.llm import html_text, language, near_copies, packing, piece_codec, quality, repeats, suffixes, surrogates, toxicity, vector_codes, vector_neighbours
from netpulse.sources.storage import computed_once


#: Probability from which a document counts as toxic; single insults in long texts stay below one half.
TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    kept = quality.verdicts(quality.ledger(_table(spark, data_dir, "documents")), "prose-1")
    return kept.withColumn("base_failed", F.col("failed").bitwiseAND(F.lit(quality.bits(quality.POLICIES["base-1"]))) != 0)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document in sequences of 4096 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), packing.tokenizer_file("word_bpe_49k.json"))


def toxicity_chain(spark: SparkSession, data_dir: str) -> toxicity.ToxicityChain:
    """Chain over the labelled categories: low quality, then toxicity."""
    categories = {"low_quality": 1 - F.col("quality"), "toxic": F.col("toxic")}
    return toxicity.ToxicityChain(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), categories)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each category for every document, and whether it is toxic."""
    scored = toxicity_chain(spark, data_dir).score(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= TOXIC_FROM).alias("toxic"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify(docs, language.LanguageModel(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_spans")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract(_table(spark, data_dir, "pages"))


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: bytes = b"netpulse") -> DataFrame:
    """Every document with personal data replaced, and the number of mentions."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.pseudonymize(docs, key, count="n_mentions")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to pieces and decoded again: size and checksums of ids and text."""
    model = packing.tokenizer_file("piece_bpe_32k.model")
    decoded = piece_codec.decode(piece_codec.encode(_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", "n_ids", "ids_crc32", F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("text_sha256"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a checksum of the rest."""
    kept = repeats.remove_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    blanks = F.translate(F.coalesce("text", F.lit("")), quality.BLANKS, " " * len(quality.BLANKS))
    words = F.array_join(F.array_remove(F.split(blanks, " "), ""), " ")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document under nine tenths of shared three-word shingles."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    groups = near_copies.copy_groups(docs, size=3, percent=90)
    counted = near_copies.shingle_counts(docs, size=3).join(groups, "doc_id", "left")
    return counted.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector; one vector of each group is kept."""
    found = vector_neighbours.near_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_code_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, the summed error of its label, and a checksum of the codebooks."""
    found = vector_codes.compress(_table(spark, data_dir, "embeddings"), keep=("label",))
    codes = computed_once(found.table)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    summed = codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return summed.select("vec_id", "code", "error", "label_error", F.lit(found.sha256()).alias("codebooks_sha256"))


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document, how many of them an earlier document has in a run of fifty, and a checksum of the rest."""
    kept = suffixes.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
