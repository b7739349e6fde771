"""Named jobs over the tables ``documents``, ``pages`` and ``labels`` of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import session
from borrowlens.llm import byte_bpe, digests, exact_dedup, manifest, near_dedup, packing, page_text, sentence_pieces, sharding, token_files, toxicity, url_cascade, whitening, word_codec

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
END_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path, the URL rule that decides it and the verdict."""
    pages = table(spark, folder, "pages").select("page_id", "url")
    return url_cascade.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of byte-level BPE tokens, with digests of its ids and of the decoded text."""
    path = byte_bpe.rank_file()
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents"), path)
    return byte_bpe.decode_ids(encoded, path).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the newest document (largest id) of the same text, which stays."""
    return exact_dedup.exact_duplicates(table(spark, folder, "documents"), stays="largest")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, each document with its slot."""
    return sharding.shard_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def write_and_read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to mappable files and read every document back from them."""
    vocabulary = word_codec.vocabulary_file("byte_bpe_50k.json")
    files = token_files.write_token_files(table(spark, folder, "documents"), session.fresh_dir(spark, "token-files"), vocabulary, END_ID)
    return token_files.read_documents(spark, files).select(
        "doc_id", "start", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32")
    )


def pack_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into sequences of 4096, one row for each piece with a digest of its ids."""
    return packed_pieces(table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The token ids of each piece of ``docs`` with their place in the packed sequences."""
    return packing.pack(packing.token_pieces(docs, word_codec.vocabulary_file("word_bpe_49k.json"), END_ID))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the oldest document (smallest id) that it reaches over near-duplicate links."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def digest_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's digest, held against that of an edited text and that of the next document."""
    return digests.digest_with_edits(table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def extract_page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's main text with its length in code points."""
    return page_text.extract_articles(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The classifier, fitted on the labelled documents that aren't held out."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.train(table(spark, folder, "documents").select("doc_id", "text"), labels)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score; a third of all documents is held out from training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.score(docs, toxicity_model(spark, folder)).select(
        "doc_id",
        toxicity.held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"),
    )


def verify_tampered_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the corpus manifest, and whether a copy of it still belongs there.

    Copies of documents with an even checksum of their id have lost their line breaks.
    """
    fields = [F.col(c) for c in manifest.FIELDS]
    even = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copy = manifest.leaf_digest(*fields[:-1], F.when(even, F.translate("text", "\n", "")).otherwise(F.col("text")))
    proven = manifest.build_manifest(table(spark, folder, "documents"), copy).withColumn("folded_root", manifest.folded_root(F.col("copy_leaf"), F.col("witness")))
    return proven.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("witness")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of SentencePiece tokens, with digests of its ids and of the decoded text."""
    path = sentence_pieces.model_file()
    encoded = sentence_pieces.encode_texts(table(spark, folder, "documents"), path)
    return sentence_pieces.decode_ids(encoded, path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def whiten_embedding_table(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened values of each embedding, with what they explain of the variance."""
    values = whitening.whiten_embeddings(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return values.withColumn("deviation", F.col("deviation").try_cast("long"))
