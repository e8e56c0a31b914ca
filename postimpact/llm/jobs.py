"""Jobs over the text and vector tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postimpact.llm.bpe import encode_documents
from postimpact.llm.contamination import find_contamination
from postimpact.llm.embedding_dedup import near_duplicate_vectors
from postimpact.llm.graph_search import nearest_neighbours
from postimpact.llm.language import identify_language, train_language
from postimpact.llm.line_dedup import dedup_lines
from postimpact.llm.minhash import grouped_rows, near_duplicates
from postimpact.llm.mixing import mix_sources
from postimpact.llm.repeats import remove_repeats
from postimpact.llm.secrets import scan_secrets
from postimpact.llm.toxicity import score_toxicity, train_toxicity
from postimpact.llm.whitening import whiten


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def id_remainder(divisor: int) -> F.Column:
    """Remainder of the CRC-32 of the document id as text, by which rows are held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor, F.lit(0))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: at least 85% of their three-word shingles are shared."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, percent=85)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from two thirds of the labelled ones."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = id_remainder(3) == 1
    model = train_toxicity(docs, read(spark, data_dir, "labels"), ~held_out)
    return (score_toxicity(docs, model, "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a mix of 150% of all words, weighted 5, 2, 1 by source, takes each document."""
    return (mix_sources(read(spark, data_dir, "documents").select("doc_id", "source", "text"))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "copies"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the multi-line passages that an earlier document holds."""
    return dedup_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded with the word-piece vocabulary."""
    return encode_documents(read(spark, data_dir, "documents"), tokenizer_file(tokenizer_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, with the number that only its owner holds."""
    return (scan_secrets(read(spark, data_dir, "documents")).withColumn("base_sha256", F.sha2("base_spans", 256))
            .select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_live", "n_example", "most_places"))


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of the same label with a cosine of at least 0.98."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    rows = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(rows, rows.where("vec_id % 50 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learned from three quarters of those with a known one."""
    docs = read(spark, data_dir, "documents")
    held_out = id_remainder(4) == 2
    found = identify_language(docs.select("doc_id", "text"), train_language(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def documents_without_copied_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once."""
    gone = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return (remove_repeats(read(spark, data_dir, "documents"))
            .select("doc_id", (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
                    F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading components of every vector, scaled to unit variance."""
    return whiten(read(spark, data_dir, "embeddings"), components=4)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that repeat ten consecutive words of a benchmark item, and a digest of those items."""
    found = find_contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def tokenizer_file(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the model, trained on all labelled ones, scores under 0.7."""
    model = train_toxicity(docs, read(spark, data_dir, "labels"), F.lit(True))
    return score_toxicity(docs, model, "toxicity").where("toxicity < 0.7").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated multi-line passages from the texts."""
    return dedup_lines(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80% of its five-word shingles.

    Texts that share an id are judged each on its own; rows that repeat id and text count once.
    """
    kept = (grouped_rows(docs).where("doc_id is not null").groupBy(F.coalesce("component", "row_key"))
            .agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key"))
    keyed = docs.where("doc_id is not null").withColumn("row_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    return docs.where("doc_id is null").unionByName(
        keyed.dropDuplicates(["row_key"]).join(kept, "row_key", "left_semi").select(*docs.columns))


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the source mix does: not at all, once or twice."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_documents(docs, tokenizer_file(), tokens=True)
